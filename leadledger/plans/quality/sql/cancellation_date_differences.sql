SELECT counsel_id,
       join_completed_at::DATE AS shown_deal_date,
       deal_at::DATE AS booked_deal_date,
       (shown_deal_date - booked_deal_date)::INT AS days_apart,
       (date_trunc('month', join_completed_at) = deal_month) IS TRUE AS same_month
FROM ${counsel_facts}
WHERE counsel_status = 'JOIN_CANCELLED'
  AND counsel_id IN (
      SELECT counsel_id FROM ${vehicle_facts}
      WHERE legacy_reportable OR (reportable AND year(cancelled_at) BETWEEN 2000 AND 2099))
  AND shown_deal_date IS DISTINCT FROM booked_deal_date
