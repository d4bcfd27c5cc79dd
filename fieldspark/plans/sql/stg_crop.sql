-- Yield totals per minute, crop, stage and pest issue; values are trimmed
-- before the 'NA' test; crop ids are a global dense rank of (type, stage).
WITH kept AS (
  SELECT trim(ts) AS ts, trim(crop_type) AS crop_type, trim(crop_yield) AS crop_yield,
         trim(growth_stage) AS growth_stage, trim(pest_issue) AS pest_issue
  FROM crop_raw
  WHERE crop_type IS NOT NULL AND crop_yield IS NOT NULL AND growth_stage IS NOT NULL AND pest_issue IS NOT NULL
), typed AS (
  SELECT strptime(ts, '%m/%d/%Y %H:%M') AS ts,
         CASE crop_type WHEN 'Cron' THEN 'Corn' WHEN 'Wheaat' THEN 'Wheat' ELSE crop_type END AS crop_type,
         CASE growth_stage WHEN 'Flowerring' THEN 'Flowering' WHEN 'Vegatative' THEN 'Vegetative'
              ELSE growth_stage END AS growth_stage,
         CASE pest_issue WHEN 'Aphidds' THEN 'Aphids' ELSE pest_issue END AS pest_issue,
         CAST(crop_yield AS DECIMAL(10,2)) AS crop_yield
  FROM kept
  WHERE crop_type <> 'NA' AND crop_yield <> 'NA' AND growth_stage <> 'NA' AND pest_issue <> 'NA'
), ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY crop_type COLLATE "binary", growth_stage COLLATE "binary") AS crop_id
  FROM typed
)
SELECT ts, CAST(crop_id AS INTEGER) AS crop_id, crop_type, growth_stage, pest_issue,
       CAST(sum(crop_yield) AS DECIMAL(20,2)) AS total_crop_yield
FROM ranked
GROUP BY ts, crop_id, crop_type, growth_stage, pest_issue
