-- Repeated non-null values of the two declared unique columns.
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
SELECT 'daily_observations' AS model, 'weather_observation_key' AS column_name,
       weather_observation_key AS value, count(*) AS occurrences
FROM d WHERE weather_observation_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'station_summary', 'station_id', station_id, count(*)
FROM s WHERE station_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
