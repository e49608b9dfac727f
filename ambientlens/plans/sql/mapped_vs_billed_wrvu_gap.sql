-- Cohort encounters whose mapped work RVU differs from the billed RVUs.
, w AS (
  SELECT m.encounter_id, m.los_cpt_code AS cpt_code, m.mapped_wrvu,
    CAST(coalesce(r.work_rvu_total, 0) AS DECIMAL(28, 2)) AS transaction_wrvu
  FROM mapped m LEFT JOIN tx_rvu r ON r.encounter_id = m.encounter_id
)
SELECT *, CAST(transaction_wrvu - mapped_wrvu AS DECIMAL(29, 2)) AS gap FROM w WHERE transaction_wrvu <> mapped_wrvu
