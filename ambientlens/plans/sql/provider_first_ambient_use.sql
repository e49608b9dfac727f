-- First ambient date per visit provider and volume before and after it.
, firsts AS (
  SELECT visit_provider_id AS provider_id, min(contact_date) AS first_ambient_date FROM cohort
  WHERE ambient_flag = 1 AND visit_provider_id IS NOT NULL GROUP BY 1
)
SELECT f.provider_id, f.first_ambient_date,
  CAST(count(CASE WHEN c.contact_date < f.first_ambient_date THEN 1 END) AS BIGINT) AS encounters_before,
  CAST(count(CASE WHEN c.contact_date >= f.first_ambient_date THEN 1 END) AS BIGINT) AS encounters_after,
  CAST(count(CASE WHEN c.contact_date >= f.first_ambient_date AND c.ambient_flag = 1 THEN 1 END) AS BIGINT) AS ambient_after
FROM firsts f JOIN cohort c ON c.visit_provider_id = f.provider_id
GROUP BY 1, 2
