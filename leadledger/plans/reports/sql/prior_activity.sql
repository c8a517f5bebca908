WITH deals AS ${contracts}
SELECT counsel_id, user_id, deal_at,
       (SELECT count(*) FROM deals earlier
        WHERE earlier.user_id = deals.user_id
          AND earlier.deal_at < deals.deal_at
          AND earlier.deal_at + INTERVAL 60 DAY >= deals.deal_at) AS prev_60d_count
FROM deals
