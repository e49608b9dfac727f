-- Raw level-of-service codes on cohort encounters that map to no work RVU.
SELECT los_cpt_code AS cpt_code, coalesce(regexp_full_match(trim(los_cpt_code), '[0-9]+'), false) AS parses_as_integer,
  CAST(count(*) AS BIGINT) AS encounters
FROM mapped WHERE mapped_wrvu = 0 GROUP BY 1, 2
