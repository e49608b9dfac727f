, unlinked AS (
  SELECT note_id, author_user_id, created_time,
    CASE WHEN len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0
      OR len(list_filter(attribution_sources, lambda x: x = 25)) > 0 THEN 1 ELSE 0 END AS ambient_note
  FROM notes n WHERE encounter_id IS NULL OR NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = n.encounter_id)
),
candidates AS (
  SELECT u.note_id, c.encounter_id, c.checkin_time
  FROM unlinked u
  JOIN providers p ON p.user_id = u.author_user_id
  JOIN cur c ON c.visit_provider_id = p.provider_id AND c.checkin_time <= u.created_time
  WHERE c.appt_status_code IN (2, 6) OR c.appt_status_code IS NULL
  QUALIFY row_number() OVER (PARTITION BY u.note_id ORDER BY c.checkin_time DESC, c.encounter_id) = 1
),
signals AS (
  SELECT encounter_id FROM ev_sde UNION SELECT encounter_id FROM ev_nas
  UNION SELECT encounter_id FROM ev_attr UNION SELECT encounter_id FROM ev_dxr
)
SELECT u.note_id, c.encounter_id AS proposed_encounter_id,
  CAST(floor(epoch(u.created_time - c.checkin_time) / 3600) AS BIGINT) AS hours_after_checkin,
  u.ambient_note,
  CASE WHEN u.ambient_note = 1 AND c.encounter_id IS NOT NULL AND s.encounter_id IS NULL THEN 1 ELSE 0 END AS adds_ambient
FROM unlinked u LEFT JOIN candidates c ON c.note_id = u.note_id LEFT JOIN signals s ON s.encounter_id = c.encounter_id
