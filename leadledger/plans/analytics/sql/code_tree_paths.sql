-- Walks down from the tops of the trees; a code that is never reached hangs on a loop.
WITH RECURSIVE codes AS (
    SELECT code_id, min(parent_code_id) AS parent_id, ifnull(min(common_code_name), '') AS name,
           min(code_depth) AS stored_depth
    FROM common_code
    WHERE code_id IS NOT NULL
    GROUP BY ALL
), reached AS (
    SELECT code_id, if(parent_id IS NULL, 'root', 'dangling') AS outcome,
           code_id AS root_code_id, 1 AS depth, name AS path
    FROM codes c
    WHERE NOT EXISTS (SELECT 1 FROM codes up WHERE up.code_id = c.parent_id)
    UNION ALL
    SELECT c.code_id, outcome, root_code_id, depth + 1, path || ' > ' || name
    FROM reached
    JOIN codes c ON c.parent_id = reached.code_id
)
SELECT code_id, ifnull(outcome, 'cycle') AS outcome, root_code_id, depth, path,
       depth = ifnull(stored_depth, 0) AS depth_matches
FROM codes
LEFT JOIN reached USING (code_id)
