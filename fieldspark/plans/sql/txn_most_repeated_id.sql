-- The id held by the most rows; ties go to the smallest id.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count
FROM txn_raw WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
ORDER BY row_count DESC, transaction_id
LIMIT 1
