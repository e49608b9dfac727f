-- Daily closure buckets credited to the provider of each ambient note author.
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
  FROM closure c LEFT JOIN pairs p ON p.encounter_id = c.encounter_id
),
credited AS (
  SELECT r.*, coalesce(ap.provider_id, r.visit_provider_id) AS cred_provider_id,
    coalesce(ap.provider_name, vp.provider_name) AS cred_provider_name
  FROM credit_rows r
  LEFT JOIN providers ap ON ap.user_id = r.author_user_id
  LEFT JOIN providers vp ON vp.provider_id = r.visit_provider_id
)
SELECT r.contact_date AS encounter_date, r.encounter_type_code, t.name AS encounter_type_name, r.cred_provider_id AS provider_id, r.cred_provider_name AS provider_name, d.department_name, d.specialty,
  CAST(sum(CASE WHEN r.amb = 1 AND r.closure_hours <= 24 THEN 1 ELSE 0 END) AS BIGINT) AS closed_within_24h_ambient,
  CAST(sum(CASE WHEN r.amb = 0 AND r.closure_hours <= 24 THEN 1 ELSE 0 END) AS BIGINT) AS closed_within_24h_non_ambient,
  CAST(sum(CASE WHEN r.amb = 1 AND r.closure_hours > 24 AND r.closure_hours <= 48 THEN 1 ELSE 0 END) AS BIGINT) AS closed_within_48h_ambient,
  CAST(sum(CASE WHEN r.amb = 0 AND r.closure_hours > 24 AND r.closure_hours <= 48 THEN 1 ELSE 0 END) AS BIGINT) AS closed_within_48h_non_ambient,
  CAST(sum(CASE WHEN r.amb = 1 AND r.closure_hours > 48 AND r.closure_hours <= 72 THEN 1 ELSE 0 END) AS BIGINT) AS closed_within_72h_ambient,
  CAST(sum(CASE WHEN r.amb = 0 AND r.closure_hours > 48 AND r.closure_hours <= 72 THEN 1 ELSE 0 END) AS BIGINT) AS closed_within_72h_non_ambient,
  CAST(sum(CASE WHEN r.amb = 1 AND r.closure_hours > 72 THEN 1 ELSE 0 END) AS BIGINT) AS closed_after_72h_ambient,
  CAST(sum(CASE WHEN r.amb = 0 AND r.closure_hours > 72 THEN 1 ELSE 0 END) AS BIGINT) AS closed_after_72h_non_ambient,
  CAST(count(DISTINCT r.encounter_id) AS BIGINT) AS total_encounters,
  CAST(sum(r.amb) AS BIGINT) AS ambient_encounters,
  CAST(sum(r.amb) AS DOUBLE) * 100.0 / count(DISTINCT r.encounter_id) AS ambient_pct
FROM credited r
LEFT JOIN type_names t ON t.code = r.encounter_type_code
LEFT JOIN visit_names v ON v.code = r.visit_type_id
LEFT JOIN departments d ON d.department_id = r.department_id
GROUP BY r.contact_date, r.encounter_type_code, t.name, r.cred_provider_id, r.cred_provider_name, d.department_name, d.specialty
