-- Initial-denial rate per encounter type and ambient label.
SELECT c.encounter_type_code, CASE WHEN c.ambient_flag = 1 THEN 'Ambient' ELSE 'Non-Ambient' END AS ambient_label,
  CAST(count(*) AS BIGINT) AS encounters,
  CAST(count(d.encounter_id) AS BIGINT) AS billed_encounters,
  CAST(count(CASE WHEN d.initial_denial_flag = 1 THEN 1 END) AS BIGINT) AS denied_encounters,
  CASE WHEN count(d.encounter_id) > 0
    THEN count(CASE WHEN d.initial_denial_flag = 1 THEN 1 END) * 100.0 / count(d.encounter_id) END AS denial_rate_pct
FROM cohort c LEFT JOIN denial_flags d ON d.encounter_id = c.encounter_id
GROUP BY 1, 2
