SELECT id, user_name, ad_point, remaining_amount, ad_point - remaining_amount AS diff
FROM users
JOIN ${ad_balance} ledger ON ledger.user_id = users.id
WHERE diff <> 0
ORDER BY abs(diff) DESC, id
