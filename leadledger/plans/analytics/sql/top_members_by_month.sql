WITH monthly AS (
    SELECT deal_month, member_id, member_name,
           count(DISTINCT counsel_id) AS deal_count,
           ifnull(sum(premium), 0)::BIGINT AS credited_premium
    FROM ${vehicle_facts}
    WHERE is_contract AND is_credited AND listed AND deal_at IS NOT NULL
    GROUP BY ALL
)
SELECT deal_month,
       (row_number() OVER (PARTITION BY deal_month
                           ORDER BY credited_premium DESC, deal_count DESC, member_id))::INT AS place,
       member_id, member_name, deal_count, credited_premium,
       credited_premium / nullif(sum(credited_premium) OVER (PARTITION BY deal_month), 0)
           AS premium_share
FROM monthly
QUALIFY place <= 10
