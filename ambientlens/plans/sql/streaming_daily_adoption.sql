-- Daily cohort totals and ambient counts.
SELECT contact_date, CAST(count(*) AS BIGINT) AS total_encounters, CAST(sum(ambient_flag) AS BIGINT) AS ambient_encounters,
  CAST(sum(ambient_flag) AS DOUBLE) * 100.0 / count(*) AS ambient_pct
FROM cohort GROUP BY contact_date
