-- Current encounters in the window of three types, status completed, arrived or missing.
SELECT encounter_id, contact_date, encounter_type_code, appt_status_code FROM cohort
