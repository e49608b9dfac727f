-- Encounters shown on more than one financials row, with the cause.
SELECT encounter_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT encounter_date) AS BIGINT) AS appointment_dates,
  CAST(count(DISTINCT provider_id) AS BIGINT) AS providers,
  CAST(count(DISTINCT cid) AS BIGINT) AS cids,
  max(transaction_wrvu) AS transaction_wrvu
FROM fin_rows GROUP BY encounter_id HAVING count(*) > 1
