-- Ambient share by weeks since each provider's first ambient encounter.
, firsts AS (
  SELECT visit_provider_id AS provider_id, min(contact_date) AS first_ambient_date FROM cohort
  WHERE ambient_flag = 1 AND visit_provider_id IS NOT NULL GROUP BY 1
)
SELECT CAST(floor(date_diff('day', f.first_ambient_date, c.contact_date) / 7) AS INTEGER) AS weeks_since,
  CAST(count(DISTINCT f.provider_id) AS BIGINT) AS providers,
  CAST(count(*) AS BIGINT) AS total_encounters, CAST(sum(c.ambient_flag) AS BIGINT) AS ambient_encounters,
  CAST(sum(c.ambient_flag) AS DOUBLE) * 100.0 / count(*) AS ambient_pct
FROM firsts f JOIN cohort c ON c.visit_provider_id = f.provider_id AND c.contact_date >= f.first_ambient_date
GROUP BY 1
