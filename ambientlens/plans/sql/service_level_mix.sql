-- Distribution of the highest calculated level of service, ambient versus not.
, lv AS (
  SELECT CASE WHEN ambient_flag = 1 THEN 'Ambient' ELSE 'Non-Ambient' END AS ambient_label,
    CAST(coalesce(list_max(calculated_levels), 0) AS INTEGER) AS service_level
  FROM cohort
)
SELECT ambient_label, service_level, CAST(count(*) AS BIGINT) AS encounters,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY ambient_label) AS share_pct
FROM lv GROUP BY 1, 2
