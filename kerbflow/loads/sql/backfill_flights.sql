-- uses: accepted_arrivals
WITH numbered AS (
    SELECT DISTINCT fetched_at::DATE AS run_date, flight_num, arrival_time, arrival_icao
    FROM accepted_arrivals WHERE flight_num IS NOT NULL
), first_seen AS (
    SELECT min(run_date) AS run_date
    FROM numbered ANTI JOIN flight USING (flight_num, arrival_time, arrival_icao)
    GROUP BY flight_num, arrival_time, arrival_icao
), runs AS (
    SELECT fetched_at::DATE AS day, count(DISTINCT response_id) AS responses FROM arrival_responses GROUP BY ALL
), counted AS (
    SELECT *,
           (SELECT count(*) FROM flatten_arrivals WHERE fetched_at::DATE = day) AS listed,
           (SELECT count(*) FROM accepted_arrivals WHERE fetched_at::DATE = day) AS accepted,
           (SELECT count(*) FROM numbered WHERE run_date = day) AS winners,
           (SELECT count(*) FROM first_seen WHERE run_date = day) AS inserted,
           (SELECT count(*) FROM accepted_arrivals WHERE fetched_at::DATE = day AND flight_num IS NULL) AS unnumbered
    FROM runs
)
SELECT day AS run_date, responses, listed - accepted AS rejected, inserted, winners - inserted AS matched, unnumbered,
       ((SELECT count(*) FROM flight) + sum(inserted + unnumbered) OVER (ORDER BY day))::BIGINT AS table_rows
FROM counted
