WITH days AS (
    FROM (FROM fleet_reports QUALIFY report_id = max(report_id) OVER (PARTITION BY city_id, report_date))
    SELECT *, report_date > max(report_date) OVER () - 7 AS is_test WHERE vehicles >= 0 AND requests >= 0
), trained AS (
    SELECT city_id, avg(requests) AS baseline FROM days WHERE NOT is_test GROUP BY city_id HAVING count(*) >= 14
)
SELECT city_id, report_date, vehicles, requests, baseline FROM days JOIN trained USING (city_id) WHERE is_test
