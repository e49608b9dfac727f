-- Charges of cohort encounters that the encounter's credits, oldest charge first, do not settle in full.
, lines AS (
  SELECT DISTINCT transaction_id, encounter_id, post_date, amount FROM transactions
  WHERE encounter_id IN (SELECT encounter_id FROM cohort)
),
credits AS (
  SELECT encounter_id, -sum(amount) AS credit FROM lines WHERE amount < 0 GROUP BY encounter_id
),
charges AS (
  SELECT *, sum(amount) OVER (PARTITION BY encounter_id ORDER BY post_date, transaction_id ROWS UNBOUNDED PRECEDING) AS charged
  FROM lines WHERE amount > 0
)
SELECT h.transaction_id, h.encounter_id, h.post_date, h.amount,
  CAST(least(h.amount, h.charged - coalesce(r.credit, 0)) AS DECIMAL(28, 2)) AS open_amount,
  CAST(date_diff('day', h.post_date, (SELECT end_date FROM params)) AS INTEGER) AS age_days,
  c.ambient_flag, coalesce(d.initial_denial_flag, 0) AS initial_denial_flag
FROM charges h
JOIN cohort c ON c.encounter_id = h.encounter_id
LEFT JOIN credits r ON r.encounter_id = h.encounter_id
LEFT JOIN denial_flags d ON d.encounter_id = h.encounter_id
WHERE h.charged > coalesce(r.credit, 0)
