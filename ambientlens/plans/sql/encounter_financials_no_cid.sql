-- The financials report without the external provider id.
SELECT * FROM fin_rows_no_cid
