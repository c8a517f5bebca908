WITH due AS (
    SELECT counsel_vehicle_id, user_id AS due_user_id
    FROM ${vehicle_facts}
    WHERE is_contract AND is_credited AND user_id IS NOT NULL
), accruals AS (
    SELECT * FROM ad_point_transactions
    WHERE type = 'ACCUMULATE' AND source = 'SYSTEM' AND status IN ('PENDING', 'COMPLETED')
)
SELECT counsel_vehicle_id,
       CASE WHEN due_user_id IS NULL THEN 'unearned'
            WHEN count(id) = 0 THEN 'missing'
            WHEN count(id) > 1 THEN 'repeated'
            WHEN any_value(user_id) <> due_user_id THEN 'wrong_member'
       END AS finding,
       due_user_id,
       count(id) AS accrual_count,
       ifnull(sum(amount), 0)::BIGINT AS accrued_amount
FROM due
FULL JOIN accruals USING (counsel_vehicle_id)
GROUP BY counsel_vehicle_id, due_user_id
HAVING finding IS NOT NULL
