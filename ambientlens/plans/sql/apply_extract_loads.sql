WITH listed AS (
  SELECT l.load_id, l.encounter_id, l.extract_time,
    EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = l.encounter_id AND e.extract_time = l.extract_time) AS arrived
  FROM encounter_loads l
),
brought AS (
  SELECT load_id, encounter_id, max(extract_time) AS latest FROM listed WHERE arrived GROUP BY ALL
),
changes AS (
  SELECT b.load_id, b.latest, max(e.latest) AS known
  FROM brought b LEFT JOIN brought e ON e.encounter_id = b.encounter_id AND e.load_id < b.load_id
  GROUP BY b.load_id, b.encounter_id, b.latest
)
SELECT load_id, count(*) AS sent_rows, count(*) FILTER (WHERE NOT arrived) AS missing_rows,
  (SELECT count(*) FROM changes c WHERE c.load_id = l.load_id AND known IS NULL) AS new_encounters,
  (SELECT count(*) FROM changes c WHERE c.load_id = l.load_id AND latest > known) AS updated_encounters,
  (SELECT count(*) FROM changes c WHERE c.load_id = l.load_id AND latest <= known) AS unchanged_encounters,
  (SELECT count(DISTINCT encounter_id) FROM brought b WHERE b.load_id <= l.load_id) AS current_encounters
FROM listed l GROUP BY load_id
