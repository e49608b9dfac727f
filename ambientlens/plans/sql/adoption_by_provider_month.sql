-- Monthly ambient share per visit provider.
SELECT date_trunc('month', c.contact_date)::DATE AS month, c.visit_provider_id AS provider_id, p.provider_name,
  CAST(count(*) AS BIGINT) AS total_encounters, CAST(sum(c.ambient_flag) AS BIGINT) AS ambient_encounters,
  CAST(sum(c.ambient_flag) AS DOUBLE) * 100.0 / count(*) AS ambient_pct
FROM cohort c LEFT JOIN providers p ON p.provider_id = c.visit_provider_id
GROUP BY 1, 2, 3
