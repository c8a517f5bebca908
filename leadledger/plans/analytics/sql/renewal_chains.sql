-- Walks down from the ends of the chains; a counsel that is never reached hangs on a loop.
WITH RECURSIVE reached AS (
    SELECT counsel_id, if(renewal_origin_counsel_id IS NULL, 'root', 'dangling') AS outcome,
           counsel_id AS root_counsel_id, 0 AS depth, user_id AS root_user_id
    FROM counsel_application c
    WHERE NOT EXISTS (SELECT 1 FROM counsel_application origin
                      WHERE origin.counsel_id = c.renewal_origin_counsel_id)
    UNION ALL
    SELECT c.counsel_id, outcome, root_counsel_id, depth + 1, root_user_id
    FROM reached
    JOIN counsel_application c ON c.renewal_origin_counsel_id = reached.counsel_id
)
SELECT counsel_id, ifnull(outcome, 'cycle') AS outcome, root_counsel_id, depth, root_user_id,
       nullif(count(depth) OVER (PARTITION BY root_counsel_id), 0) AS chain_size
FROM counsel_application
LEFT JOIN reached USING (counsel_id)
