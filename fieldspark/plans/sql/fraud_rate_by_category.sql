-- Rows, frauds and fraud share per merchant category (NULL is a group).
SELECT merchant_category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE fraudulent_flag = 1) AS BIGINT) AS frauds,
       CAST(count(*) FILTER (WHERE fraudulent_flag = 1) AS DOUBLE) / count(*) AS fraud_rate
FROM txn_raw GROUP BY merchant_category
