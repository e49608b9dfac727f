-- Change around each provider's first ambient month, less the change of providers who had not started.
-- Every mean is taken over the encounters themselves.
, starts AS (
  SELECT visit_provider_id, date_trunc('month', min(contact_date)) AS start_month FROM cohort
  WHERE ambient_flag = 1 AND visit_provider_id IS NOT NULL GROUP BY 1
),
note_share AS (
  SELECT encounter_id, 100.0 * avg(CASE WHEN dayofweek(created_time) IN (0, 6) OR hour(created_time) < 7
    OR hour(created_time) >= 18 THEN 1 ELSE 0 END) AS after_hours_pct
  FROM notes WHERE encounter_id IS NOT NULL GROUP BY 1
),
visits AS (
  SELECT s.start_month AS g, date_trunc('month', c.contact_date) AS t, n.after_hours_pct,
    date_diff('day', CAST(checkin_time AS DATE), CAST(close_time AS DATE)) * 24 + hour(close_time) - hour(checkin_time) AS closure_hours
  FROM cohort c LEFT JOIN starts s USING (visit_provider_id) LEFT JOIN note_share n USING (encounter_id)
  WHERE c.visit_provider_id IS NOT NULL
),
vals AS (
  SELECT 'closure_hours' AS measure, g, t, CAST(closure_hours AS DOUBLE) AS v FROM visits WHERE closure_hours IS NOT NULL
  UNION ALL SELECT 'after_hours_pct', g, t, after_hours_pct FROM visits WHERE after_hours_pct IS NOT NULL
),
pairs AS (
  SELECT measure, g, t, count(*) AS n, avg(v) AS now_mean FROM vals WHERE g IS NOT NULL GROUP BY ALL
),
means AS (
  SELECT p.measure, p.g, p.t, p.n, p.now_mean,
    (SELECT avg(v) FROM vals x WHERE x.measure = p.measure AND x.g = p.g AND x.t = p.g - INTERVAL 1 MONTH) AS base_mean,
    (SELECT avg(v) FROM vals x WHERE x.measure = p.measure AND x.t = p.t
       AND (x.g IS NULL OR (x.g > p.g AND x.g > p.t))) AS control_now,
    (SELECT avg(v) FROM vals x WHERE x.measure = p.measure AND x.t = p.g - INTERVAL 1 MONTH
       AND (x.g IS NULL OR (x.g > p.g AND x.g > p.t))) AS control_base
  FROM pairs p
)
SELECT measure, CAST(date_diff('month', g, t) AS INTEGER) AS months_since, count(*) AS start_months,
  CAST(sum(n) AS BIGINT) AS encounters,
  sum(n * (now_mean - base_mean - (control_now - control_base))) / sum(n) AS effect
FROM means
WHERE base_mean IS NOT NULL AND control_now IS NOT NULL AND control_base IS NOT NULL
  AND date_diff('month', g, t) BETWEEN -12 AND 12 AND date_diff('month', g, t) <> -1
GROUP BY ALL
