-- Every member with their advertising balance and spend.
SELECT m.*, ifnull(b.remaining_amount, 0) AS ad_balance, ifnull(s.total_used, 0) AS ad_spend
FROM ${member_facts} m
LEFT JOIN ${ad_balance} b ON b.user_id = m.member_id
LEFT JOIN ${ad_spend} s ON s.user_id = m.member_id
