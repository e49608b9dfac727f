-- Per child table: rows, NULL references and references to no encounter.
SELECT 'appointments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS missing_refs
FROM appointments
UNION ALL
SELECT 'notes' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS missing_refs
FROM notes
UNION ALL
SELECT 'data_elements' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS missing_refs
FROM data_elements
UNION ALL
SELECT 'received_documents' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS missing_refs
FROM received_documents
UNION ALL
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS missing_refs
FROM transactions
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE primary_encounter_id IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE primary_encounter_id IS NOT NULL AND primary_encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)) AS BIGINT) AS missing_refs
FROM accounts
