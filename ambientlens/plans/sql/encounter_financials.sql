-- Per scheduled encounter: CPT code, mapped and billed wRVU, level of service, denial flag.
SELECT * FROM fin_rows
