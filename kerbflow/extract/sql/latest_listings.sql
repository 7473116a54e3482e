-- uses: flatten_arrivals
-- The newest listing of each numbered flight and day, with its JSON element.
SELECT a.*, arrival_time::DATE AS arrival_date, e.element
FROM flatten_arrivals a JOIN feed_elements e USING (response_id, position)
WHERE feed = 'arrival' AND flight_num IS NOT NULL AND arrival_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_num, arrival_icao, arrival_date ORDER BY a.fetched_at DESC, response_id DESC, position DESC) = 1
