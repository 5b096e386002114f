-- Each usage row with its station's name and line then and a year before.
WITH dated AS (
    SELECT *, try(make_date(year, month, 1)) AS period FROM station_usage
    WHERE station_code IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
), winners AS (
    SELECT * FROM dated
    WHERE station_name IS NOT NULL AND line_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, period ORDER BY usage_id DESC) = 1
)
SELECT d.usage_id, d.station_code, d.period, a.station_name AS name_then, a.line_name AS line_then,
    b.station_name AS name_year_before, b.line_name AS line_year_before
FROM dated d
ASOF LEFT JOIN winners a ON d.station_code = a.station_code AND d.period >= a.period
ASOF LEFT JOIN winners b ON d.station_code = b.station_code AND d.period - INTERVAL 1 YEAR >= b.period
