WITH RECURSIVE units AS (
    SELECT code_id, min(parent_code_id) AS parent_id
    FROM common_code
    WHERE group_code = 'SALES_CHANNEL' AND code_id IS NOT NULL
    GROUP BY ALL
), below AS (
    SELECT code_id, code_id AS sales_channel_id FROM units
    UNION
    SELECT below.code_id, units.code_id
    FROM below
    JOIN units ON units.parent_id = below.sales_channel_id
)
SELECT code_id,
       count(member_id) FILTER (sales_channel_id = code_id) AS direct_members,
       count(member_id) AS member_count,
       ifnull(sum(deal_count), 0)::BIGINT AS deal_count,
       ifnull(sum(total_premium), 0)::BIGINT AS total_premium
FROM below
LEFT JOIN ${member_results} USING (sales_channel_id)
GROUP BY code_id
