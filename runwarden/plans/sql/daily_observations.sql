-- Typed station-day observations with key, mean, range and wet flag.
SELECT station_id || '__' || strftime(observation_date, '%Y-%m-%d') AS weather_observation_key,
       station_id, station_name, observation_date, min_temp_c, max_temp_c,
       round(CAST(CAST((min_temp_c + max_temp_c) / 2.0 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_temp_c,
       round(CAST(CAST(max_temp_c - min_temp_c AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS temperature_range_c,
       precipitation_mm, precipitation_mm > 0 AS is_wet_day
FROM weather_daily_seed
