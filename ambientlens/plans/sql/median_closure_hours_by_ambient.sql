-- Exact median, mean and maximum hours to close per type and ambient flag.
SELECT encounter_type_code, ambient_flag, CAST(count(*) AS BIGINT) AS encounters,
  CAST(median(closure_hours) AS DOUBLE) AS median_hours, avg(closure_hours) AS mean_hours,
  CAST(max(closure_hours) AS INTEGER) AS max_hours
FROM closure WHERE closure_hours IS NOT NULL
GROUP BY 1, 2
