SELECT registration_type, count(*) AS total, count(*) - count(exist_insurer_code) AS exist_null
FROM ${vehicle_facts}
WHERE signed AND live AND vehicle_live
GROUP BY ALL
ORDER BY total DESC, registration_type NULLS FIRST
