SELECT counsel_vehicle_id, counsel_id, verdict, reasons, decision_id, decision, verdict_seen,
       reviewer_id, decided_at,
       CASE decision WHEN 'APPROVED' THEN '조건 충족' WHEN 'REJECTED' THEN '조건 미충족' ELSE verdict END
           AS final_verdict,
       CASE WHEN decision IS NULL THEN 'undecided'
            WHEN verdict IS NULL THEN 'unlisted'
            WHEN final_verdict = verdict THEN 'confirmed'
            ELSE if(verdict = verdict_seen, 'overridden', 'outdated') END AS decision_state
FROM (FROM ${judged_vehicles} WHERE completed)
FULL JOIN ${final_decisions} USING (counsel_vehicle_id)
