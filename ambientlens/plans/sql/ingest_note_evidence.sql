-- Session child rows of notes with their 1-based positions.
SELECT note_id, CAST(generate_subscripts(ambient_session_ids, 1) AS INTEGER) AS position, unnest(ambient_session_ids) AS session_id
FROM notes WHERE ambient_session_ids IS NOT NULL
