, facts AS (
  SELECT c.encounter_type_code, c.visit_provider_id, date_trunc('quarter', c.contact_date) AS quarter, c.ambient_flag,
    date_diff('day', CAST(checkin_time AS DATE), CAST(close_time AS DATE)) * 24 + hour(close_time) - hour(checkin_time) AS closure_hours,
    coalesce(r.work_rvu_total, 0) AS work_rvu, d.initial_denial_flag * 100 AS denied_pct
  FROM cohort c LEFT JOIN tx_rvu r ON r.encounter_id = c.encounter_id LEFT JOIN denial_flags d ON d.encounter_id = c.encounter_id
  WHERE c.visit_provider_id IS NOT NULL
),
values_of AS (
  SELECT encounter_type_code, visit_provider_id, quarter, ambient_flag, 'closure_hours' AS measure, CAST(closure_hours AS DOUBLE) AS value FROM facts
  UNION ALL
  SELECT encounter_type_code, visit_provider_id, quarter, ambient_flag, 'work_rvu', CAST(work_rvu AS DOUBLE) FROM facts
  UNION ALL
  SELECT encounter_type_code, visit_provider_id, quarter, ambient_flag, 'denied_pct', CAST(denied_pct AS DOUBLE) FROM facts
),
groups AS (
  SELECT encounter_type_code, measure, visit_provider_id, quarter,
    count(*) FILTER (WHERE ambient_flag = 1) AS n, count(*) FILTER (WHERE ambient_flag = 0) AS m,
    sum(value) FILTER (WHERE ambient_flag = 1) AS total, avg(value) FILTER (WHERE ambient_flag = 0) AS mean
  FROM values_of WHERE value IS NOT NULL GROUP BY ALL HAVING n > 0 AND m > 0
),
wanted AS (
  SELECT unnest([3, 76, 101]) AS encounter_type_code, measure FROM (SELECT unnest(['closure_hours', 'work_rvu', 'denied_pct']) AS measure)
)
SELECT w.encounter_type_code, w.measure, count(g.n) AS matched_groups,
  coalesce(sum(n), 0) AS ambient_encounters, coalesce(sum(m), 0) AS other_encounters,
  sum(total) / sum(n) AS ambient_mean, sum(mean * n) / sum(n) AS other_mean
FROM wanted w LEFT JOIN groups g ON g.encounter_type_code = w.encounter_type_code AND g.measure = w.measure
GROUP BY ALL
