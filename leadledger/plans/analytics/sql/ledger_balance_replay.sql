WITH replayed AS (
    SELECT id, user_id,
           ifnull(CASE type WHEN 'ACCUMULATE' THEN amount WHEN 'WITHDRAW' THEN -amount END, 0)
               AS movement,
           remaining_amount,
           (sum(movement) OVER (PARTITION BY user_id ORDER BY id))::BIGINT AS replayed_balance,
           remaining_amount - replayed_balance AS drift
    FROM ad_point_transactions
    WHERE status = 'COMPLETED'
)
SELECT *, (id = min(id) FILTER (drift <> 0) OVER (PARTITION BY user_id)) IS TRUE AS first_drift
FROM replayed
