-- Per cohort encounter: the four signal flags, their OR and their sum.
SELECT encounter_id, sde, nas, attr, dxr, ambient_flag AS any_signal,
  CAST(sde + nas + attr + dxr AS INTEGER) AS signal_count
FROM cohort
