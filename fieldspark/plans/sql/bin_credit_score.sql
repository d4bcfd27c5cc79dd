-- Credit score categories over [300, 900), lower edges included.
SELECT row_id, user_credit_score,
       CASE WHEN user_credit_score >= 300 AND user_credit_score < 550 THEN 'Poor'
            WHEN user_credit_score >= 550 AND user_credit_score < 650 THEN 'Average'
            WHEN user_credit_score >= 650 AND user_credit_score < 750 THEN 'Good'
            WHEN user_credit_score >= 750 AND user_credit_score < 900 THEN 'Excellent'
       END AS credit_category
FROM txn_raw
