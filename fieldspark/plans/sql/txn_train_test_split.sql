-- Test when the first eight hex digits of md5('42:' || row_id), modulo 100, are below 30.
SELECT row_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 30
            THEN 'test' ELSE 'train' END AS split
FROM txn_raw
