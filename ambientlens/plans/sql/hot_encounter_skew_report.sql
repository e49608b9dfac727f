-- The encounters carrying the most distinct transaction lines.
, per AS (
  SELECT encounter_id, count(*) AS lines FROM (SELECT DISTINCT transaction_id, encounter_id FROM transactions WHERE encounter_id IS NOT NULL)
  GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY lines DESC, encounter_id ASC) AS rank FROM per
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.encounter_id, CAST(r.lines AS BIGINT) AS lines,
  r.lines * 100.0 / (SELECT sum(lines) FROM per) AS share_pct,
  CAST((SELECT count(*) FROM notes n WHERE n.encounter_id = r.encounter_id) AS BIGINT) AS notes
FROM ranked r WHERE r.rank <= 10
