-- Per cohort encounter that is an account's primary encounter: initial-denial flag and count.
SELECT encounter_id, initial_denial_flag, denial_count FROM denial_flags
WHERE encounter_id IN (SELECT encounter_id FROM cohort)
