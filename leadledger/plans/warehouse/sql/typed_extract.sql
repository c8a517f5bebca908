-- Every extract row with its text typed. Text is readable if it prints back as it came.
WITH cells AS (
    SELECT extract_id, name, trim(text, ' ') AS given,
           CASE WHEN name LIKE '%_dt' THEN given = strftime(try_cast(given AS DATE), '%Y-%m-%d')
                WHEN name LIKE '%_at'
                THEN given = strftime(try_cast(given AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                ELSE given IN ('0', '1')
           END IS TRUE AS readable,
           given IN ('', CASE WHEN name LIKE '%_dt' THEN '0000-00-00'
                              WHEN name LIKE '%_at' THEN '0000-00-00 00:00:00' ELSE '' END) AS blank
    FROM (UNPIVOT counsel_extract
          ON insurance_end_dt, join_completed_at, updated_at, created_at,
             is_renewal, is_deleted, is_self_family_contract
          INTO NAME name VALUE text)
), checked AS (
    SELECT extract_id,
           map(list(name) FILTER (readable), list(given) FILTER (readable)) AS good,
           list(name) FILTER (NOT readable AND NOT blank) AS unreadable
    FROM cells
    GROUP BY extract_id
), typed AS (
    SELECT * EXCLUDE (good) REPLACE (
        good['insurance_end_dt']::DATE AS insurance_end_dt,
        good['join_completed_at']::TIMESTAMP AS join_completed_at,
        good['updated_at']::TIMESTAMP AS updated_at,
        good['created_at']::TIMESTAMP AS created_at,
        good['is_renewal'] = '1' AS is_renewal,
        good['is_deleted'] = '1' AS is_deleted,
        good['is_self_family_contract'] = '1' AS is_self_family_contract)
    FROM counsel_extract
    LEFT JOIN checked USING (extract_id)
)
SELECT * EXCLUDE (unreadable),
       nullif(array_to_string(list_sort(list_distinct(list_concat(unreadable, [
           if(counsel_id IS NULL, 'counsel_id', NULL),
           if(customer_id IS NULL, 'customer_id', NULL),
           if(created_at IS NULL, 'created_at', NULL)]))), ','), '') AS bad_columns
FROM typed
