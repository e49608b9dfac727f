-- Weekly ambient counts with a trailing four-calendar-week share.
, weekly AS (
  SELECT date_trunc('week', contact_date)::DATE AS week_start, CAST(count(*) AS BIGINT) AS total_encounters,
    CAST(sum(ambient_flag) AS BIGINT) AS ambient_encounters
  FROM cohort GROUP BY 1
)
SELECT w.week_start, w.total_encounters, w.ambient_encounters,
  (SELECT CAST(sum(x.ambient_encounters) AS DOUBLE) * 100.0 / sum(x.total_encounters) FROM weekly x
   WHERE x.week_start BETWEEN w.week_start - INTERVAL 21 DAY AND w.week_start) AS rolling_4w_pct
FROM weekly w
