-- Rows, distinct transaction ids and distinct users.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_ids,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM txn_raw
