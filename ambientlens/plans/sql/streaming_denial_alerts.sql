-- Per encounter: first counting initial denial and the number of them.
, d AS (
  SELECT a.primary_encounter_id AS encounter_id, x.denial_id, x.denial_date
  FROM denials x JOIN invoices i ON i.invoice_id = x.invoice_id JOIN accounts a ON a.account_id = i.account_id
  WHERE x.initial_denial_yn = 'Y' AND a.primary_encounter_id IS NOT NULL
)
SELECT encounter_id, min(denial_date) AS first_denial_date,
  arg_min(denial_id, struct_pack(d := denial_date, i := denial_id)) AS first_denial_id,
  CAST(count(*) AS BIGINT) AS denials
FROM d GROUP BY encounter_id
