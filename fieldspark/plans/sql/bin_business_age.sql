-- Five-year business age bands over [0, 25).
SELECT row_id, merchant_business_age,
       CASE WHEN merchant_business_age >= 0 AND merchant_business_age < 25
            THEN 'Group_biz ' || CAST(CAST(floor(merchant_business_age / 5) AS INTEGER) + 1 AS VARCHAR) END AS biz_age_group
FROM txn_raw
