WITH windows AS (
    SELECT arrival_icao, arrival_time, count(*) OVER (
               PARTITION BY arrival_icao
                   ORDER BY epoch_us(arrival_time) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS size
    FROM flight WHERE arrival_icao IS NOT NULL AND arrival_time IS NOT NULL
)
SELECT arrival_icao, arrival_time::DATE AS arrival_date, count(*) AS day_arrivals,
       first(arrival_time ORDER BY size DESC, arrival_time) AS peak_start, max(size) AS peak_arrivals
FROM windows GROUP BY ALL
