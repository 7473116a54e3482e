-- uses: latest_listings
SELECT arrival_icao, arrival_date, count(*) AS flights,
       count(*) FILTER (kind = 'cancelled') AS cancelled, count(*) FILTER (kind = 'cargo') AS cargo,
       count(*) FILTER (kind = 'codeshare') AS codeshare, count(*) FILTER (kind = 'passenger') AS passenger
FROM (
    SELECT *, CASE WHEN (element ->> '$.status') = 'Cancelled' THEN 'cancelled'
                   WHEN (element -> '$.isCargo')::VARCHAR = 'true' THEN 'cargo'
                   WHEN (element -> '$.isCodeshare')::VARCHAR = 'true' THEN 'codeshare'
                   ELSE 'passenger' END AS kind
    FROM latest_listings
)
GROUP BY ALL
