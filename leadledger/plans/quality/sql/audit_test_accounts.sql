SELECT id, user_id, user_name, business_type, is_deleted
FROM users
WHERE contains(user_name, '테스트') OR contains(lower(user_id), 'test')
