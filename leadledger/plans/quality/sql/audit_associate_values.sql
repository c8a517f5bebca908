SELECT DISTINCT is_associate
FROM users
