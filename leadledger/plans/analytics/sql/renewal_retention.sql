WITH counsels AS ${counsel_facts}
SELECT date_trunc('month', c.insurance_end_dt)::DATE AS end_month,
       c.new_insurer AS insurer,
       count(DISTINCT c.counsel_id) AS expiring_count,
       count(DISTINCT c.counsel_id) FILTER (r.live) AS offered_count,
       count(DISTINCT c.counsel_id) FILTER (r.is_contract) AS renewed_count,
       count(DISTINCT c.counsel_id)
           FILTER (r.is_contract AND r.join_insurer_code <> c.join_insurer_code) AS switched_count,
       renewed_count / expiring_count AS retention_rate
FROM counsels c
LEFT JOIN counsels r ON r.renewal_origin_counsel_id = c.counsel_id AND r.counsel_id <> c.counsel_id
WHERE c.is_contract AND c.insurance_end_dt IS NOT NULL
GROUP BY 1, 2
