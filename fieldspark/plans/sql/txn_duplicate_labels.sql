-- NonDup for an id held once; otherwise the occurrence in time order (NULL times last, ties by row_id).
WITH t AS (
  SELECT row_id, transaction_id,
         strptime(transaction_date_and_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM txn_raw
)
SELECT row_id,
       CASE WHEN transaction_id IS NULL THEN '1Dup'
            WHEN count(*) OVER (PARTITION BY transaction_id) = 1 THEN 'NonDup'
            ELSE CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY ts ASC NULLS LAST, row_id) AS VARCHAR) || 'Dup'
       END AS dup_label
FROM t
