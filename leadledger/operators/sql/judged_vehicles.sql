-- Each vehicle twice: judged with the completed mappings, and with only the confirmed ones.
WITH found AS (
    SELECT *,
           [activity,
            if(is_eligible IS NOT NULL AND (completed OR business_type = 'NEW_CAR_DEALER'),
               [if(is_eligible, 'PASS', 'FAIL'), member_type], unmapped_type),
            CASE WHEN completed AND vehicle_usage_code = 'PERSONAL' THEN ['PASS', '영업용 아님']
                 WHEN completed AND vehicle_usage_code = 'COMMERCIAL' THEN ['FAIL', '영업용']
                 ELSE unmapped_usage END,
            insurer] AS findings
    FROM (SELECT *, unnest([true, false]) AS completed FROM ${vehicles_to_judge})
), decided AS (
    SELECT *,
           [f[1] FOR f IN findings] AS statuses,
           if('FAIL' IN statuses, 'FAIL', if('UNKNOWN' IN statuses, 'UNKNOWN', 'PASS')) AS worst
    FROM found
)
SELECT *,
       MAP {'PASS': '조건 충족', 'FAIL': '조건 미충족', 'UNKNOWN': '확인 필요'}[worst] AS verdict,
       array_to_string([f[2] FOR f IN findings IF f[1] = worst], ' / ') AS reasons
FROM decided
