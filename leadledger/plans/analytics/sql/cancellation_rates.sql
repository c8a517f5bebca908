SELECT deal_month, new_insurer,
       count(*) AS signed_count,
       count(*) FILTER (NOT signed) AS cancelled_count,
       count(*) FILTER (NOT signed AND cancelled_at BETWEEN deal_at AND deal_at + INTERVAL 30 DAY)
           AS early_count,
       cancelled_count / signed_count AS cancellation_rate
FROM ${counsel_facts}
WHERE live AND has_log AND deal_at IS NOT NULL AND (signed OR counsel_status = 'JOIN_CANCELLED')
GROUP BY deal_month, new_insurer
