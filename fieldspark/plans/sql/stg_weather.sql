-- Wind and rain means per minute and repaired condition (exact, rounded half
-- away from zero to six places); ids are a global dense rank of the condition.
WITH kept AS (
  SELECT * FROM weather_raw
  WHERE weather_condition IS NOT NULL AND wind_speed IS NOT NULL AND precipitation IS NOT NULL
    AND weather_condition <> 'NA' AND wind_speed <> 'NA' AND precipitation <> 'NA'
), typed AS (
  SELECT strptime(trim(ts), '%m/%d/%Y %H:%M') AS ts,
         CASE trim(weather_condition) WHEN 'Party Cloudy' THEN 'Partly Cloudy' WHEN 'Claar' THEN 'Clear'
              ELSE trim(weather_condition) END AS weather_condition,
         CAST(CAST(trim(wind_speed) AS DECIMAL(5,1)) * 100 AS HUGEINT) AS w,
         CAST(CAST(trim(precipitation) AS DECIMAL(10,2)) * 100 AS HUGEINT) AS p
  FROM kept
), ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY weather_condition COLLATE "binary") AS weather_id FROM typed
), sums AS (
  SELECT ts, weather_condition, weather_id, sum(w) AS w, sum(p) AS p, CAST(count(*) AS HUGEINT) AS n
  FROM ranked GROUP BY ts, weather_condition, weather_id
)
SELECT ts, weather_condition, CAST(weather_id AS INTEGER) AS weather_id,
       CAST(CAST(sign(w) * ((2 * abs(w) * 10000 + n) // (2 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_wind_speed,
       CAST(CAST(sign(p) * ((2 * abs(p) * 10000 + n) // (2 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_precipitation
FROM sums
