-- Ten-year age bands over [10, 90).
SELECT row_id, user_age,
       CASE WHEN user_age >= 10 AND user_age < 90
            THEN 'Age_Group ' || CAST(CAST(floor(user_age / 10) AS INTEGER) AS VARCHAR) END AS age_group
FROM txn_raw
