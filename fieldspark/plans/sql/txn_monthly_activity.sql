-- Monthly distinct users, distinct ids and rows for 2021 to 2023.
WITH t AS (
  SELECT *, try_strptime(transaction_date_and_time, '%Y-%m-%d %H:%M:%S') AS ts FROM txn_raw
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_ids,
       CAST(count(*) AS BIGINT) AS rows
FROM t
WHERE ts IS NOT NULL AND year(ts) BETWEEN 2021 AND 2023
GROUP BY 1, 2
