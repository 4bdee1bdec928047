-- Daily rows breaking any range or consistency rule.
WITH d AS (SELECT station_id || '__' || strftime(observation_date, '%Y-%m-%d') AS weather_observation_key,
       station_id, station_name, observation_date, min_temp_c, max_temp_c,
       round(CAST(CAST((min_temp_c + max_temp_c) / 2.0 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_temp_c,
       round(CAST(CAST(max_temp_c - min_temp_c AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS temperature_range_c,
       precipitation_mm, precipitation_mm > 0 AS is_wet_day
FROM weather_daily_seed
)
SELECT * FROM d
WHERE station_id IS NULL OR station_name IS NULL OR observation_date IS NULL
   OR min_temp_c IS NULL OR max_temp_c IS NULL OR mean_temp_c IS NULL
   OR temperature_range_c IS NULL OR precipitation_mm IS NULL OR is_wet_day IS NULL
   OR min_temp_c > mean_temp_c OR mean_temp_c > max_temp_c
   OR abs(mean_temp_c - (min_temp_c + max_temp_c) / 2.0) > 0.01
   OR temperature_range_c < 0
   OR abs(temperature_range_c - (max_temp_c - min_temp_c)) > 0.01
   OR precipitation_mm < 0 OR is_wet_day <> (precipitation_mm > 0)
