-- Per cohort encounter: its lowest note id and number of notes.
SELECT c.encounter_id, min(n.note_id) AS note_id, CAST(count(n.note_id) AS BIGINT) AS note_count
FROM cohort c LEFT JOIN notes n ON n.encounter_id = c.encounter_id
GROUP BY c.encounter_id
