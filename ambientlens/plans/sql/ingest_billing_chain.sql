-- Each denial resolved through invoice and account to its primary encounter.
SELECT d.denial_id, d.invoice_id, i.account_id, a.primary_encounter_id, d.initial_denial_yn, d.denial_code, d.denial_date,
  CASE WHEN i.invoice_id IS NULL THEN 'no_invoice' WHEN a.account_id IS NULL THEN 'no_account'
    WHEN a.primary_encounter_id IS NULL THEN 'no_encounter' ELSE 'ok' END AS link_status
FROM denials d LEFT JOIN invoices i ON i.invoice_id = d.invoice_id LEFT JOIN accounts a ON a.account_id = i.account_id
