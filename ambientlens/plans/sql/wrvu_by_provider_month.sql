-- Monthly mapped and billed work RVUs per appointment provider and ambient label.
SELECT date_trunc('month', encounter_date)::DATE AS month, provider_id, ambient_label,
  CAST(count(*) AS BIGINT) AS encounter_rows, CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters,
  CAST(sum(mapped_wrvu) AS DECIMAL(28, 2)) AS mapped_wrvu, CAST(sum(transaction_wrvu) AS DECIMAL(38, 2)) AS transaction_wrvu
FROM fin_rows_no_cid GROUP BY 1, 2, 3
