-- Each stretch of months in which a station kept its name and line.
WITH dated AS (
    SELECT *, try(make_date(year, month, 1)) AS period FROM station_usage
    WHERE station_code IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
), winners AS (
    SELECT * FROM dated
    WHERE station_name IS NOT NULL AND line_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_code, period ORDER BY usage_id DESC) = 1
), changes AS (
    SELECT * FROM winners
    QUALIFY [station_name, line_name] IS DISTINCT FROM
        lag([station_name, line_name]) OVER (PARTITION BY station_code ORDER BY period)
)
SELECT station_code, period AS effective_from, lead(period) OVER timeline AS effective_to,
    effective_to IS NULL AS is_current, station_name, line_name,
    lag(station_name) OVER timeline AS previous_name
FROM changes
WINDOW timeline AS (PARTITION BY station_code ORDER BY period)
