-- Walks down from the originals; an estimate that is never reached hangs on a loop.
WITH RECURSIVE estimates AS (
    SELECT DISTINCT estimate_id, parent_estimate_id, created_at FROM comparison_estimate
), reached AS (
    SELECT estimate_id, if(parent_estimate_id IS NULL, 'root', 'dangling') AS outcome,
           estimate_id AS root_estimate_id, 0 AS depth
    FROM estimates e
    WHERE NOT EXISTS (SELECT 1 FROM estimates up WHERE up.estimate_id = e.parent_estimate_id)
    UNION ALL
    SELECT e.estimate_id, outcome, root_estimate_id, depth + 1
    FROM reached
    JOIN estimates e ON e.parent_estimate_id = reached.estimate_id
)
SELECT estimate_id, ifnull(outcome, 'cycle') AS outcome, root_estimate_id, depth,
       if(depth IS NULL, NULL, 1 = row_number() OVER (
           PARTITION BY root_estimate_id ORDER BY created_at DESC, estimate_id DESC)) AS is_latest
FROM estimates
LEFT JOIN reached USING (estimate_id)
