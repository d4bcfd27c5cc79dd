-- Records per non-NULL country code.
SELECT country_code, CAST(count(*) AS BIGINT) AS transactions
FROM txn_raw
WHERE country_code IS NOT NULL
GROUP BY country_code
