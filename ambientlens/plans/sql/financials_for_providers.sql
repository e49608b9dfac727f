-- The financials report for encounters of the ten busiest visit providers.
SELECT f.* FROM fin_rows f JOIN cohort c ON c.encounter_id = f.encounter_id
WHERE c.visit_provider_id IN (SELECT provider_id FROM top_providers)
