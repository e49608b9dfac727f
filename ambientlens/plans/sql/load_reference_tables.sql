-- Provider lookup: one row per provider and external id.
SELECT provider_id, provider_name, npi,
  unnest(CASE WHEN cids IS NULL OR len(cids) = 0 THEN [CAST(NULL AS BIGINT)] ELSE cids END) AS cid, user_id
FROM providers
