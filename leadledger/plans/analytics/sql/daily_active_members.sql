WITH deals AS (
    SELECT user_id, deal_at::DATE AS dealt_on
    FROM ${contracts}
    WHERE deal_at IS NOT NULL AND user_id IN (SELECT id FROM users)
), days AS (
    SELECT unnest(generate_series(min(dealt_on), max(dealt_on), INTERVAL 1 DAY))::DATE
               AS activity_date
    FROM deals
), standing AS (
    SELECT activity_date,
           bool_or(activity_date - dealt_on BETWEEN 1 AND 60) AS today,
           bool_or(activity_date - dealt_on BETWEEN 2 AND 61) AS yesterday
    FROM days
    LEFT JOIN deals ON dealt_on BETWEEN activity_date - 61 AND activity_date
    GROUP BY activity_date, user_id
)
SELECT activity_date,
       count(*) FILTER (today) AS active_members,
       count(*) FILTER (today AND NOT yesterday) AS gained_members,
       count(*) FILTER (yesterday AND NOT today) AS lost_members
FROM standing
GROUP BY ALL
