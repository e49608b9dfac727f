-- Hours from check-in to each kind of firing ambient evidence, banded.
, ev AS (
  SELECT encounter_id, 'SDE' AS signal, recorded_time AS at FROM data_elements
  WHERE encounter_id IS NOT NULL AND len(element_values) > 0
    AND element_id IN ('SDE#8840101', 'SDE#8840102', 'SDE#8840103', 'SDE#8840104', 'SDE#8840105')
  UNION ALL SELECT encounter_id, 'NAS', created_time FROM notes
  WHERE encounter_id IS NOT NULL AND len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0
  UNION ALL SELECT encounter_id, 'ATTR', created_time FROM notes
  WHERE encounter_id IS NOT NULL AND len(list_filter(attribution_sources, lambda x: x = 25)) > 0
  UNION ALL SELECT encounter_id, 'DXR', received_time FROM received_documents
  WHERE encounter_id IS NOT NULL AND len(section_names) > 0
),
lagged AS (
  SELECT e.encounter_id, e.signal,
    CAST(floor(epoch_us(e.at - c.checkin_time) / 3600000000.0) AS BIGINT) AS lag
  FROM ev e JOIN cohort c ON c.encounter_id = e.encounter_id
  WHERE c.checkin_time IS NOT NULL
)
SELECT signal, CASE WHEN lag < 0 THEN '<0' WHEN lag <= 24 THEN '0-24' WHEN lag <= 72 THEN '25-72'
  WHEN lag <= 720 THEN '73-720' ELSE '>720' END AS lag_band,
  CAST(count(*) AS BIGINT) AS evidence_rows, CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters
FROM lagged GROUP BY 1, 2
