-- Per (minute, sensor) exact means of the cleaned sensor feed, rounded half
-- away from zero to six places with integer arithmetic on hundred-millionths.
WITH kept AS (
  SELECT * FROM sensor_raw
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND soil_moisture IS NOT NULL
    AND light_intensity IS NOT NULL AND battery_level IS NOT NULL
    AND temperature <> 'NA' AND humidity <> 'NA' AND soil_moisture <> 'NA'
    AND light_intensity <> 'NA' AND battery_level <> 'NA'
), typed AS (
  SELECT trim(replace(sensor_id, '"', '')) AS sensor_id,
         date_trunc('minute', strptime(trim(replace(ts, '"', '')), '%Y-%m-%d %H:%M:%S')) AS ts,
         CAST(CAST(trim(temperature) AS DECIMAL(5,1)) * 100000000 AS HUGEINT) AS t,
         CAST(CAST(trim(humidity) AS DECIMAL(5,1)) * 100000000 AS HUGEINT) AS h,
         CAST(CAST(trim(soil_moisture) AS DECIMAL(16,8)) * 100000000 AS HUGEINT) AS s,
         CAST(CAST(trim(light_intensity) AS DECIMAL(5,0)) * 100000000 AS HUGEINT) AS l,
         CAST(CAST(trim(battery_level) AS DECIMAL(5,1)) * 100000000 AS HUGEINT) AS b
  FROM kept
), sums AS (
  SELECT ts, sensor_id, sum(t) AS t, sum(h) AS h, sum(s) AS s, sum(l) AS l, sum(b) AS b,
         CAST(count(*) AS HUGEINT) AS n
  FROM typed GROUP BY ts, sensor_id
)
SELECT ts, sensor_id,
       CAST(CAST(sign(t) * ((2 * abs(t) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_temperature,
       CAST(CAST(sign(h) * ((2 * abs(h) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_humidity,
       CAST(CAST(sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_soil_moisture,
       CAST(CAST(sign(l) * ((2 * abs(l) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_light_intensity,
       CAST(CAST(sign(b) * ((2 * abs(b) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_battery_level
FROM sums
