-- Raw, distinct and repeated rows and keys of encounters and transactions.
SELECT 'encounters' AS table_name, CAST((SELECT count(*) FROM encounters) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(DISTINCT encounter_id) FROM encounters) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
UNION ALL
SELECT 'transactions' AS table_name, CAST((SELECT count(*) FROM transactions) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(DISTINCT transaction_id) FROM transactions) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
