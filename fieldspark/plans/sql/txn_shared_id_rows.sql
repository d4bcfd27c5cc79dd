-- Rows whose transaction id is held by more than one row.
WITH c AS (SELECT transaction_id, count(*) AS n FROM txn_raw WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT t.row_id, t.transaction_id, CAST(c.n AS BIGINT) AS id_rows
FROM txn_raw t JOIN c USING (transaction_id)
WHERE c.n > 1
