-- Distinct (encounter, author) pairs crediting ambient use on strict-cohort encounters.
, sde_notes AS (
  SELECT n.encounter_id, n.note_id, n.author_user_id FROM notes n JOIN ev_sde s ON s.encounter_id = n.encounter_id
),
nas_notes AS (
  SELECT encounter_id, note_id, author_user_id FROM notes
  WHERE encounter_id IS NOT NULL AND len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0
),
attr_notes AS (
  SELECT encounter_id, note_id, author_user_id FROM notes
  WHERE encounter_id IS NOT NULL AND len(list_filter(attribution_sources, lambda x: x = 25)) > 0
),
first_authors AS (
  SELECT encounter_id, author_user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY note_id) AS rn FROM sde_notes) WHERE rn = 1
  UNION ALL
  SELECT encounter_id, author_user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY note_id) AS rn FROM nas_notes) WHERE rn = 1
  UNION ALL
  SELECT encounter_id, author_user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY note_id) AS rn FROM attr_notes) WHERE rn = 1
  UNION ALL
  SELECT encounter_id, CAST(NULL AS VARCHAR) FROM ev_dxr
),
pairs AS (
  SELECT DISTINCT encounter_id, author_user_id FROM first_authors
)
SELECT encounter_id, author_user_id FROM pairs
WHERE encounter_id IN (SELECT encounter_id FROM strict_cohort)
