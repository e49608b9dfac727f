, windows AS (
  SELECT request_id, coalesce(start_date, DATE '2024-01-01') AS first_day, coalesce(end_date, current_date) AS last_day,
    coalesce(encounter_type_codes, [3, 76, 101]) AS types, visit_type_ids, provider_ids
  FROM report_requests
),
signals AS (
  SELECT encounter_id FROM ev_sde UNION SELECT encounter_id FROM ev_nas
  UNION SELECT encounter_id FROM ev_attr UNION SELECT encounter_id FROM ev_dxr
),
counted AS (
  SELECT c.*, s.encounter_id IS NOT NULL AS ambient,
    date_diff('day', CAST(checkin_time AS DATE), CAST(close_time AS DATE)) * 24 + hour(close_time) - hour(checkin_time) AS hours
  FROM cur c LEFT JOIN signals s ON s.encounter_id = c.encounter_id
  WHERE appt_status_code IN (2, 6) OR appt_status_code IS NULL
),
answers AS (
  SELECT w.request_id, w.first_day > w.last_day AS rejected, count(c.encounter_id) AS total,
    count(*) FILTER (WHERE c.ambient) AS ambient, count(*) FILTER (WHERE c.hours <= 24) AS closed
  FROM windows w LEFT JOIN counted c ON c.contact_date BETWEEN w.first_day AND w.last_day
    AND list_contains(w.types, c.encounter_type_code)
    AND (w.visit_type_ids IS NULL OR list_contains(w.visit_type_ids, c.visit_type_id))
    AND (w.provider_ids IS NULL OR list_contains(w.provider_ids, c.visit_provider_id))
  GROUP BY ALL
)
SELECT request_id, CASE WHEN rejected THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN NOT rejected THEN total END AS total_encounters,
  CASE WHEN NOT rejected THEN ambient END AS ambient_encounters,
  CASE WHEN NOT rejected THEN ambient * 100.0 / nullif(total, 0) END AS ambient_pct,
  CASE WHEN NOT rejected THEN closed END AS closed_within_24h
FROM answers
