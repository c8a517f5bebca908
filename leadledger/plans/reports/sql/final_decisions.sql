SELECT DISTINCT ON (counsel_vehicle_id)
       counsel_vehicle_id, decision_id, decision, verdict_seen, reviewer_id, decided_at
FROM review_decision
WHERE decision IN ('APPROVED', 'REJECTED')
ORDER BY counsel_vehicle_id, decided_at DESC, decision_id DESC
