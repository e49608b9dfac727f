-- Mean hours to close per visit provider, ambient versus not.
, per AS (
  SELECT visit_provider_id AS provider_id,
    CAST(count(CASE WHEN ambient_flag = 1 THEN 1 END) AS BIGINT) AS ambient_closed,
    CAST(count(CASE WHEN ambient_flag = 0 THEN 1 END) AS BIGINT) AS non_ambient_closed,
    avg(CASE WHEN ambient_flag = 1 THEN closure_hours END) AS ambient_mean_hours,
    avg(CASE WHEN ambient_flag = 0 THEN closure_hours END) AS non_ambient_mean_hours
  FROM closure WHERE closure_hours IS NOT NULL AND visit_provider_id IS NOT NULL
  GROUP BY 1
)
SELECT *, ambient_mean_hours - non_ambient_mean_hours AS difference_hours FROM per
WHERE ambient_closed > 0 AND non_ambient_closed > 0
