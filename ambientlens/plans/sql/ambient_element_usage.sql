-- Use of each structured data element on cohort encounters.
SELECT element_id,
  element_id IN ('SDE#8840101', 'SDE#8840102', 'SDE#8840103', 'SDE#8840104', 'SDE#8840105') AS is_ambient_element,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN len(element_values) > 0 THEN 1 END) AS BIGINT) AS rows_with_value,
  CAST(count(DISTINCT CASE WHEN len(element_values) > 0 THEN encounter_id END) AS BIGINT) AS encounters_with_value
FROM data_elements WHERE encounter_id IN (SELECT encounter_id FROM cohort)
GROUP BY element_id
