SELECT *, arrival_time::DATE AS arrival_date FROM flight
