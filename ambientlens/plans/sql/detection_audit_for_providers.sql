-- The detection audit restricted to the ten busiest visit providers.
SELECT c.contact_date AS encounter_date, c.encounter_id, c.encounter_type_code,
  t.name AS encounter_type_name, c.visit_type_id, v.name AS visit_type_name,
  c.visit_provider_id AS provider_id, pr.provider_name, d.department_name, d.specialty,
  c.checkin_time AS start_time, c.close_time, c.closure_hours, c.ambient_flag,
  c.sde AS detected_via_sde, c.nas AS detected_via_nas, c.attr AS detected_via_attr,
  c.dxr AS detected_via_dxr,
  (CASE WHEN c.sde = 1 THEN 'SDE, ' ELSE '' END) || (CASE WHEN c.nas = 1 THEN 'NAS, ' ELSE '' END)
  || (CASE WHEN c.attr = 1 THEN 'ATTR, ' ELSE '' END) || (CASE WHEN c.dxr = 1 THEN 'DXR, ' ELSE '' END)
    AS ambient_detection_methods
FROM closure c
LEFT JOIN type_names t ON t.code = c.encounter_type_code
LEFT JOIN visit_names v ON v.code = c.visit_type_id
LEFT JOIN providers pr ON pr.provider_id = c.visit_provider_id
LEFT JOIN departments d ON d.department_id = c.department_id
WHERE c.visit_provider_id IN (SELECT provider_id FROM top_providers)
