WITH merged AS ${incremental_upsert}
SELECT report, date_trunc('month', day)::DATE AS report_month,
       count(*) AS row_count, ifnull(sum(amount), 0)::BIGINT AS premium
FROM (
    WITH counsel_application AS (SELECT * EXCLUDE (extract_id) FROM merged)
    SELECT 'member_report' AS report, signed_up_at::DATE AS day, total_premium AS amount
    FROM ${member_report}
    UNION ALL
    SELECT 'contract_eligibility_report', deal_date::DATE, premium
    FROM ${contract_eligibility_report}
    UNION ALL
    SELECT 'cancellation_report', cancelled_date::DATE, premium
    FROM ${cancellation_report}
)
GROUP BY ALL
