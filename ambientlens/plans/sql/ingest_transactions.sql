-- Distinct transaction lines with their posting month.
SELECT DISTINCT transaction_id, encounter_id, post_date, tx_type, proc_code, work_rvu, pos_id, amount,
  date_trunc('month', post_date)::DATE AS post_month
FROM transactions
