-- Transaction lines per type and days from visit to posting.
, lines AS (
  SELECT DISTINCT transaction_id, encounter_id, tx_type, post_date, amount FROM transactions
  WHERE encounter_id IS NOT NULL
),
lagged AS (
  SELECT l.tx_type, l.amount, date_diff('day', c.contact_date, l.post_date) AS lag
  FROM lines l JOIN cur c ON c.encounter_id = l.encounter_id
)
SELECT tx_type, CASE WHEN lag < 0 THEN '<0' WHEN lag <= 3 THEN '0-3' WHEN lag <= 30 THEN '4-30'
  WHEN lag <= 90 THEN '31-90' ELSE '>90' END AS lag_band,
  CAST(count(*) AS BIGINT) AS lines, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_total
FROM lagged GROUP BY 1, 2
