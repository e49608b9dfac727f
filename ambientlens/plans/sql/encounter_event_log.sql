, events AS (
  SELECT encounter_id, 1 AS kind, 'checkin' AS event, checkin_time AS event_time, NULL::BIGINT AS source_id, 0 AS ambient FROM cohort
  UNION ALL
  SELECT encounter_id, 2, 'close', close_time, NULL, 0 FROM cohort
  UNION ALL
  SELECT encounter_id, 3, 'note', created_time, note_id,
    CASE WHEN len(list_filter(ambient_session_ids, lambda x: x IS NOT NULL)) > 0
      OR len(list_filter(attribution_sources, lambda x: x = 25)) > 0 THEN 1 ELSE 0 END FROM notes
  UNION ALL
  SELECT encounter_id, 4, 'element', recorded_time, value_id,
    CASE WHEN element_id IN ('SDE#8840101', 'SDE#8840102', 'SDE#8840103', 'SDE#8840104', 'SDE#8840105')
      AND len(element_values) > 0 THEN 1 ELSE 0 END FROM data_elements
  UNION ALL
  SELECT encounter_id, 5, 'document', received_time, document_id, CASE WHEN len(section_names) > 0 THEN 1 ELSE 0 END FROM received_documents
  UNION ALL
  SELECT DISTINCT encounter_id, 6, 'charge', CAST(post_date AS TIMESTAMP), NULL::BIGINT, 0 FROM transactions WHERE tx_type = 1
  UNION ALL
  SELECT a.primary_encounter_id, 7, 'denial', CAST(d.denial_date AS TIMESTAMP), d.denial_id, 0
  FROM denials d JOIN invoices i ON i.invoice_id = d.invoice_id JOIN accounts a ON a.account_id = i.account_id
),
own AS (
  SELECT e.* FROM events e WHERE event_time IS NOT NULL AND encounter_id IN (SELECT encounter_id FROM cohort)
)
SELECT encounter_id, row_number() OVER w AS position, event, event_time, source_id, ambient,
  CAST(floor(date_diff('microsecond', lag(event_time) OVER w, event_time) / 60000000) AS BIGINT) AS minutes_since_previous
FROM own WINDOW w AS (PARTITION BY encounter_id ORDER BY event_time, kind, source_id)
