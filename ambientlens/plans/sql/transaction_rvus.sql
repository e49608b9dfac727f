-- Per cohort encounter: work RVUs over distinct transaction lines and the highest place type.
SELECT r.encounter_id, CAST(r.work_rvu_total AS DECIMAL(28, 2)) AS work_rvu_total, r.max_pos_type
FROM tx_rvu r WHERE r.encounter_id IN (SELECT encounter_id FROM cohort)
