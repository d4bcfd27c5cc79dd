-- Raw readings received more than an hour after they were taken.
WITH r AS (
  SELECT trim(replace(sensor_id, '"', '')) AS sensor_id,
         try_strptime(trim(replace(ts, '"', '')), '%Y-%m-%d %H:%M:%S') AS reading_time,
         received_at
  FROM sensor_raw
)
SELECT sensor_id, reading_time, received_at,
       CAST(floor(epoch_us(received_at - reading_time) / 1000000) AS BIGINT) AS delay_seconds
FROM r
WHERE reading_time IS NOT NULL AND received_at > reading_time + INTERVAL 60 MINUTE
