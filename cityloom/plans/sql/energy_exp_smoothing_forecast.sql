-- Every energy series forecast by exponential smoothing.
WITH points AS (
    SELECT sector, energy_type, make_date(year, month, 1) AS period, avg(consumption_gwh) AS actual
    FROM energy_usage
    WHERE sector IS NOT NULL AND energy_type IS NOT NULL AND isfinite(consumption_gwh)
        AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), levels AS (
    SELECT *, list_reduce(list(actual) OVER timeline, lambda old, new: 0.7 * old + 0.3 * new) AS level
    FROM points
    WINDOW timeline AS (PARTITION BY sector, energy_type ORDER BY period)
), forecasts AS (
    SELECT *, lag(level) OVER (PARTITION BY sector, energy_type ORDER BY period) AS expected FROM levels
)
SELECT sector, energy_type, period, actual, coalesce(expected, actual) AS forecast,
    avg(abs(actual - expected)) OVER series AS mae,
    sqrt(avg(pow(actual - expected, 2)) OVER series) AS rmse,
    arg_max(level, period) OVER series AS next_forecast
FROM forecasts
WINDOW series AS (PARTITION BY sector, energy_type)
QUALIFY count(*) OVER series >= 3
