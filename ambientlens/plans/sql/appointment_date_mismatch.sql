-- Appointments of cohort encounters dated differently from the encounter.
SELECT a.appointment_id, a.encounter_id, c.contact_date AS encounter_date, a.contact_date AS appointment_date,
  CAST(date_diff('day', c.contact_date, a.contact_date) AS INTEGER) AS day_shift,
  (a.contact_date < (SELECT start_date FROM params) OR a.contact_date > (SELECT end_date FROM params)) AS outside_window
FROM appointments a JOIN cohort c ON c.encounter_id = a.encounter_id
WHERE a.contact_date <> c.contact_date
