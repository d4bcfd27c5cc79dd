-- Mean monthly distinct transaction ids per year, 2021 to 2023.
WITH t AS (
  SELECT *, try_strptime(transaction_date_and_time, '%Y-%m-%d %H:%M:%S') AS ts FROM txn_raw
), m AS (
  SELECT year(ts) AS y, month(ts) AS mo, count(DISTINCT transaction_id) AS n
  FROM t WHERE ts IS NOT NULL AND year(ts) BETWEEN 2021 AND 2023 GROUP BY 1, 2
)
SELECT CAST(y AS INTEGER) AS year, CAST(avg(n) AS DOUBLE) AS avg_monthly_transactions FROM m GROUP BY y
