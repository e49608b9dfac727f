-- Session ids on notes of two or more encounters.
, s AS (
  SELECT encounter_id, note_id, created_time, unnest(ambient_session_ids) AS session_id FROM notes
  WHERE encounter_id IS NOT NULL
)
SELECT session_id, CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters, CAST(count(DISTINCT note_id) AS BIGINT) AS notes,
  min(created_time) AS first_created, max(created_time) AS last_created
FROM s WHERE session_id IS NOT NULL AND session_id <> ''
GROUP BY 1 HAVING count(DISTINCT encounter_id) >= 2
