-- Half-point reputation bands over [1.0, 24.5); band k starts at 0.5k + 0.5.
SELECT row_id, merchant_reputation_score,
       CASE WHEN merchant_reputation_score >= 1.0 AND merchant_reputation_score < 24.5
                 AND NOT isnan(merchant_reputation_score)
            THEN 'reputation_group ' || CAST(CAST(floor((merchant_reputation_score - 1.0) * 2) AS INTEGER) + 1 AS VARCHAR)
       END AS merch_rep_score
FROM txn_raw
