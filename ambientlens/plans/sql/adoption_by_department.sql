-- Ambient share per department id.
SELECT c.department_id, d.department_name, d.specialty,
  CAST(count(*) AS BIGINT) AS total_encounters, CAST(sum(c.ambient_flag) AS BIGINT) AS ambient_encounters,
  CAST(sum(c.ambient_flag) AS DOUBLE) * 100.0 / count(*) AS ambient_pct
FROM cohort c LEFT JOIN departments d ON d.department_id = c.department_id
GROUP BY 1, 2, 3
