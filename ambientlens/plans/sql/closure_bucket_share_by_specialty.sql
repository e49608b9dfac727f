-- Share of closed strict-cohort encounters per hours bucket, by specialty and ambient flag.
SELECT d.specialty, c.ambient_flag, CAST(count(*) AS BIGINT) AS encounters,
  CAST(count(c.closure_hours) AS BIGINT) AS closed,
  CASE WHEN count(c.closure_hours) > 0 THEN count(CASE WHEN c.closure_hours <= 24 THEN 1 END) * 100.0 / count(c.closure_hours) END AS pct_24h,
  CASE WHEN count(c.closure_hours) > 0 THEN count(CASE WHEN c.closure_hours > 24 AND c.closure_hours <= 48 THEN 1 END) * 100.0 / count(c.closure_hours) END AS pct_48h,
  CASE WHEN count(c.closure_hours) > 0 THEN count(CASE WHEN c.closure_hours > 48 AND c.closure_hours <= 72 THEN 1 END) * 100.0 / count(c.closure_hours) END AS pct_72h,
  CASE WHEN count(c.closure_hours) > 0 THEN count(CASE WHEN c.closure_hours > 72 THEN 1 END) * 100.0 / count(c.closure_hours) END AS pct_over_72h
FROM closure c LEFT JOIN departments d ON d.department_id = c.department_id
GROUP BY 1, 2
