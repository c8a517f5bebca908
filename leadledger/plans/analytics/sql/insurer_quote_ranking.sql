WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY estimate_id ORDER BY amount) AS place,
           amount - min(amount) OVER (PARTITION BY estimate_id) AS gap
    FROM ${estimate_quotes}
    QUALIFY count(*) OVER (PARTITION BY estimate_id) >= 2
)
SELECT date_trunc('month', created_at)::DATE AS quote_month, insurer,
       count(*) AS quote_count,
       count(*) FILTER (place = 1) AS cheapest_count,
       avg(place) AS mean_rank,
       avg(gap) AS mean_gap
FROM ranked
GROUP BY ALL
