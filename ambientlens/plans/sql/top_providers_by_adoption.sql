-- The twenty visit providers with the highest ambient share (at least 50 encounters).
, per AS (
  SELECT visit_provider_id AS provider_id, CAST(count(*) AS BIGINT) AS total_encounters,
    CAST(sum(ambient_flag) AS BIGINT) AS ambient_encounters,
    CAST(sum(ambient_flag) AS DOUBLE) * 100.0 / count(*) AS ambient_pct
  FROM cohort WHERE visit_provider_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.ambient_pct DESC, p.total_encounters DESC, p.provider_id ASC) AS INTEGER) AS rank,
    p.provider_id, pr.provider_name, p.total_encounters, p.ambient_encounters, p.ambient_pct
  FROM per p LEFT JOIN providers pr ON pr.provider_id = p.provider_id
) WHERE rank <= 20
