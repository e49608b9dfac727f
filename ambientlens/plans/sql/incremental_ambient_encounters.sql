-- Encounters with ambient evidence (no cohort) and the first time seen.
, ev AS (
  SELECT encounter_id, 1 AS sde, 0 AS nas, 0 AS attr, 0 AS dxr, recorded_time AS t FROM data_elements
  WHERE encounter_id IS NOT NULL AND len(element_values) > 0
    AND element_id IN ('SDE#8840101', 'SDE#8840102', 'SDE#8840103', 'SDE#8840104', 'SDE#8840105')
  UNION ALL
  SELECT encounter_id, 0,
    CASE WHEN len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0 THEN 1 ELSE 0 END,
    CASE WHEN len(list_filter(attribution_sources, lambda x: x = 25)) > 0 THEN 1 ELSE 0 END, 0, created_time
  FROM notes WHERE encounter_id IS NOT NULL
    AND (len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0 OR len(list_filter(attribution_sources, lambda x: x = 25)) > 0)
  UNION ALL
  SELECT encounter_id, 0, 0, 0, 1, received_time FROM received_documents
  WHERE encounter_id IS NOT NULL AND len(section_names) > 0
),
ev_state AS (
  SELECT encounter_id, max(sde) AS sde, max(nas) AS nas, max(attr) AS attr, max(dxr) AS dxr, min(t) AS first_time
  FROM ev GROUP BY encounter_id
)
SELECT encounter_id, CAST(sde AS INTEGER) AS sde, CAST(nas AS INTEGER) AS nas, CAST(attr AS INTEGER) AS attr,
  CAST(dxr AS INTEGER) AS dxr, first_time AS first_seen
FROM ev_state
