-- The six declared not-null tests with their null-row counts.
WITH d AS (SELECT station_id || '__' || strftime(observation_date, '%Y-%m-%d') AS weather_observation_key,
       station_id, station_name, observation_date, min_temp_c, max_temp_c,
       round(CAST(CAST((min_temp_c + max_temp_c) / 2.0 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_temp_c,
       round(CAST(CAST(max_temp_c - min_temp_c AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS temperature_range_c,
       precipitation_mm, precipitation_mm > 0 AS is_wet_day
FROM weather_daily_seed
), s AS (WITH d AS (SELECT station_id || '__' || strftime(observation_date, '%Y-%m-%d') AS weather_observation_key,
       station_id, station_name, observation_date, min_temp_c, max_temp_c,
       round(CAST(CAST((min_temp_c + max_temp_c) / 2.0 AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS mean_temp_c,
       round(CAST(CAST(max_temp_c - min_temp_c AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS temperature_range_c,
       precipitation_mm, precipitation_mm > 0 AS is_wet_day
FROM weather_daily_seed
)
SELECT station_id, station_name, min(observation_date) AS first_observation_date,
       max(observation_date) AS last_observation_date, count(*) AS observation_days,
       round(CAST(CAST(avg(mean_temp_c) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS average_mean_temp_c,
       min(min_temp_c) AS period_min_temp_c, max(max_temp_c) AS period_max_temp_c,
       round(CAST(CAST(sum(precipitation_mm) AS VARCHAR) AS DECIMAL(38, 10)), 2)::DOUBLE AS total_precipitation_mm,
       count(*) FILTER (WHERE is_wet_day) AS wet_days
FROM d GROUP BY station_id, station_name
)
SELECT 'trips' AS model, 'pickup_at' AS column_name,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS failures FROM taxi_trip_seed
UNION ALL SELECT 'trips', 'dropoff_at', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)
FROM taxi_trip_seed
UNION ALL SELECT 'daily_observations', 'weather_observation_key',
       count(*) FILTER (WHERE weather_observation_key IS NULL) FROM d
UNION ALL SELECT 'station_summary', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM s
UNION ALL SELECT 'weather_daily_seed', 'station_id', count(*) FILTER (WHERE station_id IS NULL)
FROM weather_daily_seed
UNION ALL SELECT 'weather_daily_seed', 'observation_date',
       count(*) FILTER (WHERE observation_date IS NULL) FROM weather_daily_seed
