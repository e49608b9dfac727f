-- Current encounters: the latest extract per encounter.
SELECT encounter_id, contact_date, encounter_type_code, appt_status_code, visit_type_id, visit_provider_id, department_id, checkin_time, close_time, effective_time, los_cpt_code, los_procedure_id, calculated_levels, extract_time FROM cur
