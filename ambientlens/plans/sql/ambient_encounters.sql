-- Cohort encounters with at least one ambient signal.
SELECT encounter_id FROM cohort WHERE ambient_flag = 1
