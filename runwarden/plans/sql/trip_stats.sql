-- Row count and average duration of the trips.
WITH t AS (SELECT tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, trip_distance,
       fare_amount, pickup_zip, dropoff_zip,
       round(CAST(trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
                        / 1000000) AS DECIMAL(20, 0)) / 60, 2)::DECIMAL(24, 2) AS trip_minutes
FROM taxi_trip_seed
)
SELECT count(*) AS rows, round(avg(trip_minutes), 2)::DECIMAL(25, 2) AS average_trip_minutes FROM t
