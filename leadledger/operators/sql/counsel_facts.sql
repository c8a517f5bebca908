-- Every counsel with its logged times, whether it is a contract, and its labels.
WITH timed AS (
    SELECT c.*,
           c.counsel_id IN (SELECT counsel_id FROM counsel_status_log) AS has_log,
           (SELECT min(l.created_at) FROM counsel_status_log l
            WHERE l.counsel_id = c.counsel_id
              AND l.new_counsel_status = 'ACCUMULATE_PENDING') AS pending_at,
           (SELECT max(l.created_at) FROM counsel_status_log l
            WHERE l.counsel_id = c.counsel_id
              AND l.new_counsel_status = 'JOIN_CANCELLED') AS cancelled_at,
           c.is_deleted IS NOT TRUE AS live,
           (c.counsel_status IN ('ACCUMULATE_PENDING', 'JOIN_COMPLETED')) IS TRUE AS signed
    FROM counsel_application c
)
SELECT timed.*,
       live AND signed AND has_log AS is_contract,
       coalesce(pending_at, join_completed_at) AS deal_at,
       date_trunc('month', deal_at)::DATE AS deal_month,
       coalesce(MAP {'DEALER_APP': '딜러앱', 'RENEWAL': '갱신', 'CS': 'CS'}[channel_path], '기타')
           AS channel,
       coalesce(known.label, join_insurer_code) AS new_insurer,
       coalesce(MAP {'ACCUMULATE_PENDING': '지급대기', 'JOIN_COMPLETED': '가입완료'}[counsel_status],
                counsel_status) AS status,
       if(is_renewal, '갱신', '신규') AS counsel_kind,
       if(is_self_family_contract, 'Y', 'N') AS self_family
FROM timed
LEFT JOIN ${insurer_names} known ON known.code = join_insurer_code
