-- Billed work RVUs per encounter over distinct transaction ids (no cohort).
, l AS (
  SELECT DISTINCT transaction_id, encounter_id, work_rvu, post_date FROM transactions
  WHERE work_rvu IS NOT NULL AND encounter_id IS NOT NULL
)
SELECT encounter_id, CAST(sum(work_rvu) AS DECIMAL(28, 2)) AS work_rvu_total, CAST(count(*) AS BIGINT) AS lines,
  max(post_date) AS last_post_date
FROM l GROUP BY encounter_id
