-- The raw placement feed with NULL text replaced by ''.
SELECT coalesce(sensor_id, '') AS sensor_id, coalesce(location_name, '') AS location_name,
       coalesce(latitude, '') AS latitude, coalesce(longitude, '') AS longitude,
       coalesce(elevation, '') AS elevation, coalesce(region, '') AS region
FROM location_raw
