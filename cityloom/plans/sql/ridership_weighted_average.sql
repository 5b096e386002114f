-- Each station's monthly trips, their weighted moving average and their changes.
WITH points AS (
    SELECT station_code, make_date(year, month, 1) AS period, avg(tap_in_count + tap_out_count) AS trips
    FROM station_usage
    WHERE station_code IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
    GROUP BY ALL
    HAVING trips IS NOT NULL
), framed AS (
    SELECT *, list(trips) OVER (timeline ROWS 6 PRECEDING) AS recent, lag(trips) OVER timeline AS previous
    FROM points
    WINDOW timeline AS (PARTITION BY station_code ORDER BY period)
)
SELECT station_code, period, trips,
    if(len(recent) = 7, list_sum(list_transform(recent, lambda x, weight: x * weight)) / 28, NULL) AS wma,
    trips - previous AS difference
FROM framed
