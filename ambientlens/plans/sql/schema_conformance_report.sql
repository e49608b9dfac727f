-- Per table and rule, the rows that break the declared promises.
SELECT 'encounters' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM encounters
UNION ALL
SELECT 'encounters', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM encounters WHERE encounter_id IS NOT NULL GROUP BY encounter_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM encounters) AS BIGINT)
UNION ALL
SELECT 'encounters', 'exact_duplicate', CAST((SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS BIGINT), CAST((SELECT count(*) FROM encounters) AS BIGINT)
UNION ALL
SELECT 'encounters', 'null_filled', CAST(count(*) FILTER (WHERE contact_date IS NULL OR effective_time IS NULL OR encounter_id IS NULL OR extract_time IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM encounters
UNION ALL
SELECT 'appointments' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE appointment_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM appointments
UNION ALL
SELECT 'appointments', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM appointments) AS BIGINT)
UNION ALL
SELECT 'appointments', 'exact_duplicate', CAST((SELECT count(*) FROM appointments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments)) AS BIGINT), CAST((SELECT count(*) FROM appointments) AS BIGINT)
UNION ALL
SELECT 'appointments', 'null_filled', CAST(count(*) FILTER (WHERE appointment_id IS NULL OR contact_date IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM appointments
UNION ALL
SELECT 'notes' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE note_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM notes
UNION ALL
SELECT 'notes', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM notes WHERE note_id IS NOT NULL GROUP BY note_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM notes) AS BIGINT)
UNION ALL
SELECT 'notes', 'exact_duplicate', CAST((SELECT count(*) FROM notes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM notes)) AS BIGINT), CAST((SELECT count(*) FROM notes) AS BIGINT)
UNION ALL
SELECT 'notes', 'null_filled', CAST(count(*) FILTER (WHERE created_time IS NULL OR note_id IS NULL OR note_text IS NULL OR note_type IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM notes
UNION ALL
SELECT 'data_elements' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE value_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM data_elements
UNION ALL
SELECT 'data_elements', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM data_elements WHERE value_id IS NOT NULL GROUP BY value_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM data_elements) AS BIGINT)
UNION ALL
SELECT 'data_elements', 'exact_duplicate', CAST((SELECT count(*) FROM data_elements) - (SELECT count(*) FROM (SELECT DISTINCT * FROM data_elements)) AS BIGINT), CAST((SELECT count(*) FROM data_elements) AS BIGINT)
UNION ALL
SELECT 'data_elements', 'null_filled', CAST(count(*) FILTER (WHERE element_id IS NULL OR recorded_time IS NULL OR value_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM data_elements
UNION ALL
SELECT 'received_documents' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE document_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM received_documents
UNION ALL
SELECT 'received_documents', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM received_documents WHERE document_id IS NOT NULL GROUP BY document_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM received_documents) AS BIGINT)
UNION ALL
SELECT 'received_documents', 'exact_duplicate', CAST((SELECT count(*) FROM received_documents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM received_documents)) AS BIGINT), CAST((SELECT count(*) FROM received_documents) AS BIGINT)
UNION ALL
SELECT 'received_documents', 'null_filled', CAST(count(*) FILTER (WHERE document_id IS NULL OR received_time IS NULL OR sender_org IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM received_documents
UNION ALL
SELECT 'transactions' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM transactions
UNION ALL
SELECT 'transactions', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM transactions) AS BIGINT)
UNION ALL
SELECT 'transactions', 'exact_duplicate', CAST((SELECT count(*) FROM transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS BIGINT), CAST((SELECT count(*) FROM transactions) AS BIGINT)
UNION ALL
SELECT 'transactions', 'null_filled', CAST(count(*) FILTER (WHERE amount IS NULL OR post_date IS NULL OR transaction_id IS NULL OR tx_type IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM transactions
UNION ALL
SELECT 'accounts' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM accounts
UNION ALL
SELECT 'accounts', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM accounts) AS BIGINT)
UNION ALL
SELECT 'accounts', 'exact_duplicate', CAST((SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS BIGINT), CAST((SELECT count(*) FROM accounts) AS BIGINT)
UNION ALL
SELECT 'accounts', 'null_filled', CAST(count(*) FILTER (WHERE account_id IS NULL OR created_date IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM accounts
UNION ALL
SELECT 'invoices' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM invoices
UNION ALL
SELECT 'invoices', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM invoices) AS BIGINT)
UNION ALL
SELECT 'invoices', 'exact_duplicate', CAST((SELECT count(*) FROM invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) AS BIGINT), CAST((SELECT count(*) FROM invoices) AS BIGINT)
UNION ALL
SELECT 'invoices', 'null_filled', CAST(count(*) FILTER (WHERE invoice_date IS NULL OR invoice_id IS NULL OR invoice_number IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM invoices
UNION ALL
SELECT 'denials' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE denial_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM denials
UNION ALL
SELECT 'denials', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM denials WHERE denial_id IS NOT NULL GROUP BY denial_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM denials) AS BIGINT)
UNION ALL
SELECT 'denials', 'exact_duplicate', CAST((SELECT count(*) FROM denials) - (SELECT count(*) FROM (SELECT DISTINCT * FROM denials)) AS BIGINT), CAST((SELECT count(*) FROM denials) AS BIGINT)
UNION ALL
SELECT 'denials', 'null_filled', CAST(count(*) FILTER (WHERE denial_code IS NULL OR denial_date IS NULL OR denial_id IS NULL OR invoice_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM denials
UNION ALL
SELECT 'providers' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM providers
UNION ALL
SELECT 'providers', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM providers) AS BIGINT)
UNION ALL
SELECT 'providers', 'exact_duplicate', CAST((SELECT count(*) FROM providers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM providers)) AS BIGINT), CAST((SELECT count(*) FROM providers) AS BIGINT)
UNION ALL
SELECT 'providers', 'null_filled', CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM providers
UNION ALL
SELECT 'departments' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE department_id IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM departments
UNION ALL
SELECT 'departments', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM departments WHERE department_id IS NOT NULL GROUP BY department_id) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM departments) AS BIGINT)
UNION ALL
SELECT 'departments', 'exact_duplicate', CAST((SELECT count(*) FROM departments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS BIGINT), CAST((SELECT count(*) FROM departments) AS BIGINT)
UNION ALL
SELECT 'departments', 'null_filled', CAST(count(*) FILTER (WHERE department_id IS NULL OR department_name IS NULL OR specialty IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM departments
UNION ALL
SELECT 'codes' AS table_name, 'null_key' AS rule, CAST(count(*) FILTER (WHERE code_set IS NULL) AS BIGINT) AS violations, CAST(count(*) AS BIGINT) AS rows FROM codes
UNION ALL
SELECT 'codes', 'repeated_key', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM codes WHERE code_set IS NOT NULL GROUP BY code_set, code) WHERE n > 1), 0) AS BIGINT), CAST((SELECT count(*) FROM codes) AS BIGINT)
UNION ALL
SELECT 'codes', 'exact_duplicate', CAST((SELECT count(*) FROM codes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM codes)) AS BIGINT), CAST((SELECT count(*) FROM codes) AS BIGINT)
UNION ALL
SELECT 'codes', 'null_filled', CAST(count(*) FILTER (WHERE code IS NULL OR code_set IS NULL OR name IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM codes
