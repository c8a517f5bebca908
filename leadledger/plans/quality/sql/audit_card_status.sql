SELECT business_card_status, count(*) AS cnt
FROM users
GROUP BY ALL
ORDER BY cnt DESC, business_card_status NULLS FIRST
