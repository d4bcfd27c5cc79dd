-- Soil means per minute, exact and rounded half away from zero to six places
-- (values in hundred-millionths, so unrounded moisture keeps eight places).
WITH kept AS (
  SELECT * FROM soil_raw
  WHERE soil_comp IS NOT NULL AND soil_moisture IS NOT NULL AND soil_ph IS NOT NULL
    AND nitrogen_level IS NOT NULL AND phosphorus_level IS NOT NULL AND organic_matter IS NOT NULL
    AND soil_comp <> 'NA' AND soil_moisture <> 'NA' AND soil_ph <> 'NA'
    AND nitrogen_level <> 'NA' AND phosphorus_level <> 'NA' AND organic_matter <> 'NA'
), typed AS (
  SELECT strptime(trim(ts), '%m/%d/%Y %H:%M') AS ts,
         CAST(CAST(trim(soil_comp) AS DECIMAL(10,2)) * 100000000 AS HUGEINT) AS c,
         CAST(CAST(trim(soil_moisture) AS DECIMAL(16,8)) * 100000000 AS HUGEINT) AS m,
         CAST(CAST(trim(soil_ph) AS DECIMAL(10,2)) * 100000000 AS HUGEINT) AS ph,
         CAST(CAST(trim(nitrogen_level) AS DECIMAL(10,2)) * 100000000 AS HUGEINT) AS nl,
         CAST(CAST(trim(phosphorus_level) AS DECIMAL(10,2)) * 100000000 AS HUGEINT) AS pl,
         CAST(CAST(trim(organic_matter) AS DECIMAL(10,2)) * 100000000 AS HUGEINT) AS om
  FROM kept
), sums AS (
  SELECT ts, sum(c) AS c, sum(m) AS m, sum(ph) AS ph, sum(nl) AS nl, sum(pl) AS pl, sum(om) AS om,
         CAST(count(*) AS HUGEINT) AS n
  FROM typed GROUP BY ts
)
SELECT ts,
       CAST(CAST(sign(c) * ((2 * abs(c) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_soil_comp,
       CAST(CAST(sign(m) * ((2 * abs(m) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_soil_moisture,
       CAST(CAST(sign(ph) * ((2 * abs(ph) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_soil_ph,
       CAST(CAST(sign(nl) * ((2 * abs(nl) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_nitrogen_level,
       CAST(CAST(sign(pl) * ((2 * abs(pl) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_phosphorus_level,
       CAST(CAST(sign(om) * ((2 * abs(om) + 100 * n) // (200 * n)) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) AS avg_organic_matter
FROM sums
