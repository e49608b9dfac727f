-- Every raw level-of-service code form on current encounters.
SELECT los_cpt_code AS cpt_code,
  CASE WHEN los_cpt_code IS NULL THEN 'null'
    WHEN trim(los_cpt_code) = '' THEN 'empty'
    WHEN los_cpt_code <> trim(los_cpt_code) AND regexp_full_match(trim(los_cpt_code), '[0-9]+') THEN 'padded'
    WHEN regexp_full_match(los_cpt_code, '0[0-9]*') THEN 'leading_zero'
    WHEN regexp_full_match(los_cpt_code, '[0-9]+\.[0-9]+') THEN 'decimal'
    WHEN regexp_matches(los_cpt_code, '\p{L}') THEN 'alphanumeric'
    WHEN regexp_full_match(los_cpt_code, '[0-9]+') THEN 'digits'
    ELSE 'other' END AS form,
  CAST(count(*) AS BIGINT) AS encounters
FROM cur GROUP BY 1, 2
