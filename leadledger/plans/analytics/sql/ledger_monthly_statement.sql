WITH entries AS (
    SELECT *, date_trunc('month', created_at)::DATE AS entry_month
    FROM ad_point_transactions
    WHERE status = 'COMPLETED'
), months AS (
    SELECT user_id,
           unnest(generate_series(min(entry_month), max(entry_month), INTERVAL 1 MONTH))::DATE
               AS statement_month
    FROM entries
    GROUP BY user_id
), so_far AS (
    SELECT *, entry_month = statement_month AS this_month
    FROM months
    JOIN entries USING (user_id)
    WHERE entry_month <= statement_month
)
SELECT user_id, statement_month,
       count(*) FILTER (this_month) AS entry_count,
       ifnull(last(remaining_amount ORDER BY id) FILTER (NOT this_month), 0) AS opening_balance,
       ifnull(sum(amount) FILTER (this_month AND type = 'ACCUMULATE'), 0)::BIGINT AS accrued,
       ifnull(sum(amount) FILTER (this_month AND type = 'WITHDRAW'), 0)::BIGINT AS withdrawn,
       ifnull(last(remaining_amount ORDER BY id), 0) AS closing_balance
FROM so_far
GROUP BY user_id, statement_month
