, months AS (
  SELECT DISTINCT date_trunc('month', contact_date)::DATE AS month FROM encounters
),
states AS (
  SELECT m.month, 'first' AS state, e.* FROM months m JOIN encounters e ON e.extract_time < m.month + INTERVAL 1 MONTH
  UNION ALL
  SELECT m.month, 'final', e.* FROM months m CROSS JOIN encounters e
),
versions AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY month, state, encounter_id ORDER BY extract_time DESC) = 1
),
evidence AS (
  SELECT encounter_id, created_time AS at FROM notes
  WHERE len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0 OR len(list_filter(attribution_sources, lambda x: x = 25)) > 0
  UNION ALL
  SELECT encounter_id, recorded_time FROM data_elements
  WHERE element_id IN ('SDE#8840101', 'SDE#8840102', 'SDE#8840103', 'SDE#8840104', 'SDE#8840105') AND len(element_values) > 0
  UNION ALL
  SELECT encounter_id, received_time FROM received_documents WHERE len(section_names) > 0
),
members AS (
  SELECT v.month, v.state, v.encounter_id,
    EXISTS (SELECT 1 FROM evidence s WHERE s.encounter_id = v.encounter_id
      AND (v.state = 'final' OR s.at < v.month + INTERVAL 1 MONTH)) AS ambient
  FROM versions v, params p
  WHERE date_trunc('month', v.contact_date) = v.month AND v.contact_date BETWEEN p.start_date AND p.end_date
    AND v.encounter_type_code IN (3, 76, 101) AND (v.appt_status_code IN (2, 6) OR v.appt_status_code IS NULL)
    AND v.encounter_id IS NOT NULL
),
pairs AS (
  SELECT coalesce(a.month, b.month) AS month, a.ambient AS first_ambient, b.ambient AS final_ambient
  FROM (SELECT * FROM members WHERE state = 'first') a
  FULL JOIN (SELECT * FROM members WHERE state = 'final') b ON a.month = b.month AND a.encounter_id = b.encounter_id
)
SELECT month,
  count(first_ambient) AS first_total, count(*) FILTER (WHERE first_ambient) AS first_ambient,
  count(*) FILTER (WHERE first_ambient) * 100.0 / nullif(count(first_ambient), 0) AS first_pct,
  count(final_ambient) AS final_total, count(*) FILTER (WHERE final_ambient) AS final_ambient,
  count(*) FILTER (WHERE final_ambient) * 100.0 / nullif(count(final_ambient), 0) AS final_pct,
  count(*) FILTER (WHERE first_ambient IS NULL) AS added,
  count(*) FILTER (WHERE final_ambient IS NULL) AS removed,
  count(*) FILTER (WHERE first_ambient <> final_ambient) AS relabelled
FROM pairs GROUP BY month
