-- Cohort encounters per combination of the four signals.
SELECT sde, nas, attr, dxr, CAST(count(*) AS BIGINT) AS encounters,
  CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM cohort) AS share_pct
FROM cohort GROUP BY 1, 2, 3, 4
