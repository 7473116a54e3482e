-- uses: flatten_arrivals
SELECT * FROM flatten_arrivals
WHERE arrival_time::DATE = fetched_at::DATE + 1 AND arrival_time::TIME BETWEEN TIME '08:00:00' AND TIME '20:00:00'
