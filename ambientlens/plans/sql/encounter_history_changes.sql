-- Fields changed between consecutive extracts of each encounter.
, v AS (
  SELECT DISTINCT encounter_id, extract_time, appt_status_code, close_time, checkin_time, encounter_type_code,
    visit_provider_id, department_id, los_cpt_code, calculated_levels
  FROM encounters WHERE encounter_id IS NOT NULL
),
p AS (
  SELECT v.*,
    lag(appt_status_code) OVER w AS o_status, lag(close_time) OVER w AS o_close, lag(checkin_time) OVER w AS o_checkin,
    lag(encounter_type_code) OVER w AS o_type, lag(visit_provider_id) OVER w AS o_prov, lag(department_id) OVER w AS o_dep,
    lag(los_cpt_code) OVER w AS o_cpt, lag(calculated_levels) OVER w AS o_levels,
    row_number() OVER w AS version
  FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY extract_time)
),
ch AS (
  SELECT encounter_id, extract_time, 'appt_status_code' AS column_name, CAST(o_status AS VARCHAR) AS old_value, CAST(appt_status_code AS VARCHAR) AS new_value, o_status IS DISTINCT FROM appt_status_code AS changed, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'close_time', strftime(o_close, '%Y-%m-%d %H:%M:%S.%f'), strftime(close_time, '%Y-%m-%d %H:%M:%S.%f'), o_close IS DISTINCT FROM close_time, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'checkin_time', strftime(o_checkin, '%Y-%m-%d %H:%M:%S.%f'), strftime(checkin_time, '%Y-%m-%d %H:%M:%S.%f'), o_checkin IS DISTINCT FROM checkin_time, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'encounter_type_code', CAST(o_type AS VARCHAR), CAST(encounter_type_code AS VARCHAR), o_type IS DISTINCT FROM encounter_type_code, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'visit_provider_id', o_prov, visit_provider_id, o_prov IS DISTINCT FROM visit_provider_id, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'department_id', CAST(o_dep AS VARCHAR), CAST(department_id AS VARCHAR), o_dep IS DISTINCT FROM department_id, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'los_cpt_code', o_cpt, los_cpt_code, o_cpt IS DISTINCT FROM los_cpt_code, version FROM p
  UNION ALL SELECT encounter_id, extract_time, 'calculated_levels',
    CASE WHEN o_levels IS NOT NULL THEN '[' || array_to_string(o_levels, ',') || ']' END,
    CASE WHEN calculated_levels IS NOT NULL THEN '[' || array_to_string(calculated_levels, ',') || ']' END,
    o_levels IS DISTINCT FROM calculated_levels, version FROM p
)
SELECT encounter_id, extract_time, column_name, old_value, new_value FROM ch WHERE version > 1 AND changed
