-- Current encounters by report and the first rule that leaves them out of it.
, all_flagged AS (
  SELECT c.*, (contact_date BETWEEN (SELECT start_date FROM params) AND (SELECT end_date FROM params)) AS in_window,
    coalesce(encounter_type_code IN (3, 76, 101), false) AS in_types,
    encounter_id IN (SELECT encounter_id FROM ev_sde) AS has_sde,
    encounter_id IN (SELECT encounter_id FROM ev_nas UNION SELECT encounter_id FROM ev_attr UNION SELECT encounter_id FROM ev_dxr) AS has_other,
    encounter_id IN (SELECT encounter_id FROM notes WHERE encounter_id IS NOT NULL) AS has_note,
    encounter_id IN (SELECT encounter_id FROM appt) AS has_appt
  FROM cur c
),
reports(report) AS (
  VALUES ('adoption_by_encounter_type'), ('encounter_detection_audit'), ('daily_closure_by_provider'), ('encounter_financials')
),
reasons(reason) AS (VALUES ('date'), ('type'), ('status'), ('missing_status'), ('no_appointment'), ('counted')),
judged AS (
  SELECT report, CASE
      WHEN NOT in_window THEN 'date'
      WHEN report <> 'adoption_by_encounter_type' AND NOT in_types THEN 'type'
      WHEN appt_status_code NOT IN (2, 6) THEN 'status'
      WHEN report IN ('encounter_detection_audit', 'daily_closure_by_provider') AND appt_status_code IS NULL THEN 'missing_status'
      WHEN report = 'encounter_financials' AND NOT has_appt THEN 'no_appointment'
      ELSE 'counted' END AS reason,
    has_other OR (has_sde AND (has_note OR report <> 'daily_closure_by_provider')) AS ambient
  FROM all_flagged, reports
)
SELECT r.report, s.reason, count(j.report) AS encounters, count(CASE WHEN j.ambient THEN 1 END) AS ambient_encounters
FROM reports r CROSS JOIN reasons s LEFT JOIN judged j ON j.report = r.report AND j.reason = s.reason
GROUP BY r.report, s.reason
