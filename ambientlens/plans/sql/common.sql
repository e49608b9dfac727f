-- Shared definitions of the report population and the four ambient signals,
-- written for DuckDB over the input tables.  Every query file continues this
-- WITH list.
WITH params AS (
  SELECT DATE '2024-01-01' AS start_date, current_date AS end_date
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY encounter_id ORDER BY extract_time DESC) AS rn
    FROM encounters e WHERE encounter_id IS NOT NULL
  ) WHERE rn = 1
),
win AS (
  SELECT c.* FROM cur c, params p
  WHERE c.contact_date BETWEEN p.start_date AND p.end_date
),
ev_sde AS (
  SELECT DISTINCT encounter_id FROM data_elements
  WHERE encounter_id IS NOT NULL
    AND element_id IN ('SDE#8840101', 'SDE#8840102', 'SDE#8840103', 'SDE#8840104', 'SDE#8840105')
    AND len(element_values) > 0
),
ev_nas AS (
  SELECT DISTINCT encounter_id FROM notes
  WHERE encounter_id IS NOT NULL AND len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0
),
ev_attr AS (
  SELECT DISTINCT encounter_id FROM notes
  WHERE encounter_id IS NOT NULL AND len(list_filter(attribution_sources, lambda x: x = 25)) > 0
),
ev_dxr AS (
  SELECT DISTINCT encounter_id FROM received_documents
  WHERE encounter_id IS NOT NULL AND len(section_names) > 0
),
win_flags AS (
  SELECT w.*,
    CASE WHEN s.encounter_id IS NULL THEN 0 ELSE 1 END AS sde,
    CASE WHEN n.encounter_id IS NULL THEN 0 ELSE 1 END AS nas,
    CASE WHEN a.encounter_id IS NULL THEN 0 ELSE 1 END AS attr,
    CASE WHEN d.encounter_id IS NULL THEN 0 ELSE 1 END AS dxr
  FROM win w
  LEFT JOIN ev_sde s ON s.encounter_id = w.encounter_id
  LEFT JOIN ev_nas n ON n.encounter_id = w.encounter_id
  LEFT JOIN ev_attr a ON a.encounter_id = w.encounter_id
  LEFT JOIN ev_dxr d ON d.encounter_id = w.encounter_id
),
flagged AS (
  SELECT *, greatest(sde, nas, attr, dxr) AS ambient_flag FROM win_flags
),
cohort AS (
  SELECT * FROM flagged
  WHERE encounter_type_code IN (3, 76, 101) AND (appt_status_code IN (2, 6) OR appt_status_code IS NULL)
),
strict_cohort AS (
  SELECT * FROM flagged
  WHERE encounter_type_code IN (3, 76, 101) AND appt_status_code IN (2, 6)
),
type_names AS (
  SELECT DISTINCT TRY_CAST(code AS INTEGER) AS code, name FROM codes WHERE code_set = 'encounter_type'
),
visit_names AS (
  SELECT DISTINCT code, name FROM codes WHERE code_set = 'visit_type'
),
procedure_names AS (
  SELECT DISTINCT TRY_CAST(code AS BIGINT) AS code, name FROM codes WHERE code_set = 'procedure'
),
place_types AS (
  SELECT DISTINCT TRY_CAST(code AS BIGINT) AS code, type_code FROM codes WHERE code_set = 'place_of_service'
),
top_providers AS (
  SELECT visit_provider_id AS provider_id FROM win
  WHERE visit_provider_id IS NOT NULL
  GROUP BY visit_provider_id
  ORDER BY count(*) DESC, visit_provider_id ASC
  LIMIT 10
),
closure AS (
  SELECT s.*,
    CAST(date_diff('day', CAST(checkin_time AS DATE), CAST(close_time AS DATE)) * 24
         + hour(close_time) - hour(checkin_time) AS INTEGER) AS closure_hours
  FROM strict_cohort s
),
appt AS (
  SELECT encounter_id, contact_date AS encounter_date, provider_id AS appt_provider
  FROM appointments WHERE encounter_id IS NOT NULL
),
prov_cid AS (
  SELECT provider_id, provider_name, npi,
    UNNEST(CASE WHEN cids IS NULL OR len(cids) = 0 THEN [CAST(NULL AS BIGINT)] ELSE cids END) AS cid
  FROM providers
),
tx_distinct AS (
  SELECT DISTINCT transaction_id, encounter_id, work_rvu, pos_id FROM transactions
  WHERE work_rvu IS NOT NULL AND encounter_id IS NOT NULL
),
tx_rvu AS (
  SELECT t.encounter_id, sum(t.work_rvu) AS work_rvu_total, max(pt.type_code) AS max_pos_type
  FROM tx_distinct t LEFT JOIN place_types pt ON pt.code = t.pos_id
  GROUP BY t.encounter_id
),
denial_flags AS (
  SELECT a.primary_encounter_id AS encounter_id,
    max(CASE WHEN d.initial_denial_yn = 'Y' THEN 1 ELSE 0 END) AS initial_denial_flag,
    CAST(count(CASE WHEN d.initial_denial_yn = 'Y' THEN 1 END) AS BIGINT) AS denial_count
  FROM accounts a
  LEFT JOIN invoices i ON i.account_id = a.account_id
  LEFT JOIN denials d ON d.invoice_id = i.invoice_id
  WHERE a.primary_encounter_id IS NOT NULL
  GROUP BY a.primary_encounter_id
),
cpt AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(trim(c.los_cpt_code), '[0-9]+') THEN TRY_CAST(trim(c.los_cpt_code) AS INTEGER) END AS cpt_int
  FROM cohort c
),
mapped AS (
  SELECT c.*, CAST(CASE cpt_int
      WHEN 99202 THEN 0.93 WHEN 99203 THEN 1.60 WHEN 99204 THEN 2.60 WHEN 99205 THEN 3.50
      WHEN 99211 THEN 0.18 WHEN 99212 THEN 0.70 WHEN 99213 THEN 1.30 WHEN 99214 THEN 1.92
      WHEN 99215 THEN 2.80 ELSE 0 END AS DECIMAL(18, 2)) AS mapped_wrvu
  FROM cpt c
),
fin_rows AS (
  SELECT DISTINCT c.encounter_id, ap.encounter_date, c.encounter_type_code, tn.name AS encounter_type_name,
    c.visit_type_id, p.npi, p.provider_id, p.provider_name, p.cid, d.specialty,
    CASE WHEN c.ambient_flag = 1 THEN 'Ambient' ELSE 'Non-Ambient' END AS ambient_label,
    pt.type_code AS place_of_service, rv.max_pos_type AS pos_type_code,
    c.los_cpt_code AS cpt_code, pn.name AS cpt_description, c.mapped_wrvu,
    CAST(coalesce(rv.work_rvu_total, 0) AS DECIMAL(28, 2)) AS transaction_wrvu,
    CAST(coalesce(list_max(c.calculated_levels), 0) AS INTEGER) AS service_level,
    CAST(coalesce(dn.initial_denial_flag, 0) AS INTEGER) AS initial_denial_flag
  FROM mapped c
  JOIN appt ap ON ap.encounter_id = c.encounter_id
  LEFT JOIN prov_cid p ON p.provider_id = ap.appt_provider
  LEFT JOIN departments d ON d.department_id = c.department_id
  LEFT JOIN place_types pt ON pt.code = d.pos_id
  LEFT JOIN procedure_names pn ON pn.code = c.los_procedure_id
  LEFT JOIN type_names tn ON tn.code = c.encounter_type_code
  LEFT JOIN tx_rvu rv ON rv.encounter_id = c.encounter_id
  LEFT JOIN denial_flags dn ON dn.encounter_id = c.encounter_id
),
fin_rows_no_cid AS (
  SELECT DISTINCT * EXCLUDE (cid) FROM fin_rows
)
