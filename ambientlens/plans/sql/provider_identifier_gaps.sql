-- Providers used on encounters or appointments that lack an identifier.
, enc_use AS (
  SELECT visit_provider_id AS provider_id, count(*) AS n FROM cur WHERE visit_provider_id IS NOT NULL GROUP BY 1
),
appt_use AS (
  SELECT provider_id, count(*) AS n FROM appointments WHERE provider_id IS NOT NULL GROUP BY 1
),
used AS (
  SELECT coalesce(e.provider_id, a.provider_id) AS provider_id, coalesce(e.n, 0) AS encounters, coalesce(a.n, 0) AS appointments
  FROM enc_use e FULL OUTER JOIN appt_use a ON a.provider_id = e.provider_id
),
flags AS (
  SELECT u.provider_id, p.provider_id IS NOT NULL AS in_providers, p.provider_name IS NULL AS missing_name,
    p.npi IS NULL AS missing_npi, coalesce(len(p.cids), 0) = 0 AS missing_cid, p.user_id IS NULL AS missing_user,
    CAST(u.encounters AS BIGINT) AS encounters, CAST(u.appointments AS BIGINT) AS appointments
  FROM used u LEFT JOIN providers p ON p.provider_id = u.provider_id
)
SELECT * FROM flags WHERE NOT in_providers OR missing_name OR missing_npi OR missing_cid OR missing_user
