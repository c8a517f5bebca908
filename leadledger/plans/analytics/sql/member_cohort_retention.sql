WITH cohorts AS (
    SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
)
SELECT cohort_month,
       date_diff('month', cohort_month, deal_at)::INT AS months_since,
       cohort_size,
       count(DISTINCT user_id) AS active_members,
       count(*) AS contract_count,
       active_members / cohort_size AS active_share
FROM cohorts
JOIN ${contracts} USING (user_id)
WHERE months_since >= 0
GROUP BY 1, 2, 3
