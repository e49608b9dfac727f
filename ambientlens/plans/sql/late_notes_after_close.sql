-- Notes written after their encounter closed, per author and month.
SELECT n.author_user_id, date_trunc('month', c.contact_date)::DATE AS month,
  CAST(count(*) AS BIGINT) AS notes,
  CAST(count(CASE WHEN n.created_time > c.close_time THEN 1 END) AS BIGINT) AS late_notes,
  max(CASE WHEN n.created_time > c.close_time
      THEN CAST(floor(epoch_us(n.created_time - c.close_time) / 3600000000.0) AS BIGINT) END) AS max_late_hours
FROM notes n JOIN cohort c ON c.encounter_id = n.encounter_id
WHERE c.close_time IS NOT NULL
GROUP BY 1, 2
