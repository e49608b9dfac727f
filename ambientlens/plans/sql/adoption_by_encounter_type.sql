-- Ambient share per encounter type (all types, missing status kept).
, pop AS (
  SELECT * FROM flagged WHERE appt_status_code IN (2, 6) OR appt_status_code IS NULL
)
SELECT p.encounter_type_code, t.name AS encounter_type_name,
  CAST(count(DISTINCT p.encounter_id) AS BIGINT) AS total_encounters,
  CAST(sum(p.ambient_flag) AS BIGINT) AS ambient_encounters,
  CAST(sum(1 - p.ambient_flag) AS BIGINT) AS non_ambient_encounters,
  CAST(sum(p.ambient_flag) AS DOUBLE) * 100.0 / count(DISTINCT p.encounter_id) AS ambient_pct
FROM pop p LEFT JOIN type_names t ON t.code = p.encounter_type_code
GROUP BY p.encounter_type_code, t.name
