-- One row per distinct estimate and quote on it.
WITH objects AS (
    SELECT DISTINCT estimate_id, request_vehicle_id, created_at,
           if(json_valid(insurer_amounts) AND regexp_matches(insurer_amounts, '^\s*\{'),
              insurer_amounts, '{}') AS body
    FROM comparison_estimate
), entries AS (
    SELECT estimate_id, request_vehicle_id, created_at, entry.key AS insurer,
           entry.value ->> '$' AS text
    FROM objects, json_each(body) entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY estimate_id, entry.key)
)
SELECT * EXCLUDE (text), text::BIGINT AS amount
FROM entries
WHERE regexp_full_match(text, '[0-9]{1,18}')
