SELECT old_insurer, new_insurer,
       count(*) AS vehicle_count,
       ifnull(sum(premium), 0)::BIGINT AS premium,
       count(*) / sum(count(*)) OVER (PARTITION BY old_insurer) AS share_of_old
FROM ${vehicle_facts}
WHERE is_contract AND reportable AND old_insurer IS NOT NULL AND new_insurer IS NOT NULL
GROUP BY old_insurer, new_insurer
