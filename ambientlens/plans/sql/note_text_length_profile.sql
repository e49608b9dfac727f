-- Note text length by note type and session presence.
SELECT note_type, coalesce(len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0, false) AS has_session,
  CAST(count(*) AS BIGINT) AS notes, CAST(coalesce(sum(length(note_text)), 0) AS BIGINT) AS total_chars,
  CAST(max(length(note_text)) AS INTEGER) AS max_chars,
  CAST(count(*) FILTER (WHERE length(note_text) > 10000) AS BIGINT) AS over_10000
FROM notes GROUP BY 1, 2
