SELECT user_id, id AS last_entry_id, remaining_amount
FROM ad_point_transactions
WHERE id IN (SELECT max(id) FILTER (status = 'COMPLETED') FROM ad_point_transactions GROUP BY user_id)
