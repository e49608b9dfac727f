-- Ambient share per encounter type for the ten busiest visit providers.
SELECT p.encounter_type_code, t.name AS encounter_type_name,
  CAST(count(DISTINCT p.encounter_id) AS BIGINT) AS total_encounters,
  CAST(sum(p.ambient_flag) AS BIGINT) AS ambient_encounters,
  CAST(sum(1 - p.ambient_flag) AS BIGINT) AS non_ambient_encounters,
  CAST(sum(p.ambient_flag) AS DOUBLE) * 100.0 / count(DISTINCT p.encounter_id) AS ambient_pct
FROM cohort p LEFT JOIN type_names t ON t.code = p.encounter_type_code
WHERE p.visit_provider_id IN (SELECT provider_id FROM top_providers)
GROUP BY p.encounter_type_code, t.name
