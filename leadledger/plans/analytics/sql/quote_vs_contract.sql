WITH last_quotes AS (
    SELECT counsel_vehicle_id, estimate_id, insurer, amount
    FROM ${estimate_quotes}
    JOIN (SELECT DISTINCT request_vehicle_id, counsel_vehicle_id FROM comparison_request_vehicle)
        USING (request_vehicle_id)
    QUALIFY rank() OVER (PARTITION BY counsel_vehicle_id
                         ORDER BY created_at DESC, estimate_id DESC) = 1
)
SELECT counsel_vehicle_id, estimate_id,
       count(*) AS quote_count,
       first(insurer ORDER BY amount, insurer) AS best_insurer,
       min(amount) AS best_amount,
       min(amount) FILTER (insurer = join_insurer_code) AS chosen_amount,
       premium,
       premium - best_amount AS above_best
FROM ${vehicle_facts}
JOIN last_quotes USING (counsel_vehicle_id)
WHERE is_contract AND vehicle_live
GROUP BY counsel_vehicle_id, estimate_id, premium
