-- The reportable vehicles of dated contracts, with the findings that need no code mapping.
SELECT v.*, a.prev_60d_count,
       strftime(v.deal_at, '%Y-%m-%d') AS deal_date,
       CASE WHEN member_id IS NULL THEN ['UNKNOWN', '유치회원 없음']
            ELSE if(a.prev_60d_count = 0, ['FAIL', '활동회원 N'], ['PASS', '활동회원 Y'])
       END AS activity,
       CASE WHEN join_insurer_code <> exist_insurer_code THEN ['PASS', '타사 갱신']
            WHEN NOT is_credited THEN ['FAIL', '동일 보험사 갱신']
            ELSE ['UNKNOWN', if(join_insurer_code IS NULL, '새가입보험사 정보 없음', '기존보험사 정보 없음')]
       END AS insurer,
       ['UNKNOWN', if(member_id IS NULL, NULL, printf('회원유형 미확인(%s/%s)',
           ifnull(business_type, '-'), ifnull(business_sub_type, '-')))] AS unmapped_type,
       ['UNKNOWN', ifnull(printf('차량용도 미확인(%s)', vehicle_usage_code), '차량용도 정보 없음')]
           AS unmapped_usage
FROM ${vehicle_facts} v
JOIN ${prior_activity} a ON a.counsel_id = v.counsel_id
WHERE reportable AND year(v.deal_at) BETWEEN 2000 AND 2099
