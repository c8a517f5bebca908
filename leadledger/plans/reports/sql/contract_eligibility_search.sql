WITH tested AS (
    SELECT counsel_vehicle_id, counsel_id, deal_date, verdict, reasons, prev_60d_count,
           verdict = '조건 충족' AS by_verdict,
           member_type = '신차딜러(수입)' AS by_type,
           new_insurer = '삼성화재' AS by_insurer,
           regexp_matches(counsel_manager, 'an', 'i') AS by_manager,
           regexp_matches(member_name, '김.', 's') AS by_member,
           by_verdict AND by_type AND by_insurer AND by_manager AND by_member AS combined
    FROM ${judged_vehicles}
    WHERE completed AND deal_at >= '2023-01-01' AND deal_at < '2025-07-01'
)
SELECT search_name, counsel_vehicle_id, counsel_id, deal_date, verdict, reasons, prev_60d_count
FROM (UNPIVOT tested ON COLUMNS('^by_|^combined$') INTO NAME search_name VALUE hit)
WHERE hit
