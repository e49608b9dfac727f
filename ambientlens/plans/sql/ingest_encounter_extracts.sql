-- Encounter history: every distinct extract with its keys present, partitioned by contact date.
SELECT DISTINCT encounter_id, contact_date, encounter_type_code, appt_status_code, visit_type_id, visit_provider_id, department_id, checkin_time, close_time, effective_time, los_cpt_code, los_procedure_id, calculated_levels, extract_time, contact_date AS ingest_day FROM encounters
WHERE encounter_id IS NOT NULL AND contact_date IS NOT NULL AND extract_time IS NOT NULL
