SELECT user_id, ifnull(sum(amount), 0)::BIGINT AS total_used
FROM ad_point_transactions
WHERE type = 'WITHDRAW' AND status = 'COMPLETED'
GROUP BY ALL
