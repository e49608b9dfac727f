-- Credited note authors resolving to a provider other than the visit provider.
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
),
credit_rows AS (
  SELECT c.*, p.author_user_id, CASE WHEN p.encounter_id IS NULL THEN 0 ELSE 1 END AS amb
  FROM strict_cohort c LEFT JOIN pairs p ON p.encounter_id = c.encounter_id
),
credited AS (
  SELECT r.*, coalesce(ap.provider_id, r.visit_provider_id) AS cred_provider_id,
    coalesce(ap.provider_name, vp.provider_name) AS cred_provider_name
  FROM credit_rows r
  LEFT JOIN providers ap ON ap.user_id = r.author_user_id
  LEFT JOIN providers vp ON vp.provider_id = r.visit_provider_id
)
SELECT encounter_id, author_user_id, cred_provider_id AS provider_id, visit_provider_id
FROM credited
WHERE amb = 1 AND author_user_id IN (SELECT user_id FROM providers WHERE user_id IS NOT NULL)
  AND (visit_provider_id IS NULL OR cred_provider_id <> visit_provider_id)
