-- Open cohort encounters per visit provider and age band as of the run date.
, open_enc AS (
  SELECT visit_provider_id AS provider_id, contact_date,
    date_diff('day', contact_date, (SELECT end_date FROM params)) AS age
  FROM cohort WHERE close_time IS NULL AND contact_date <= (SELECT end_date FROM params)
)
SELECT provider_id, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '>90' END AS age_band,
  CAST(count(*) AS BIGINT) AS open_encounters, min(contact_date) AS oldest_contact_date
FROM open_enc GROUP BY 1, 2
