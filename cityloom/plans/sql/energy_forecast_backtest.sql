-- The one-step error of three forecast methods on every energy series.
WITH points AS (
    SELECT sector, energy_type, make_date(year, month, 1) AS period, avg(consumption_gwh) AS actual
    FROM energy_usage
    WHERE sector IS NOT NULL AND energy_type IS NOT NULL AND isfinite(consumption_gwh)
        AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sector, energy_type ORDER BY period) AS place FROM points
), ahead AS (
    SELECT *, lead(actual) OVER timeline AS outcome,
        (actual + lag(actual) OVER timeline + lag(actual, 2) OVER timeline) / 3 AS sma,
        list_reduce(list(actual) OVER timeline, lambda old, new: 0.7 * old + 0.3 * new) AS smoothing,
        regr_intercept(actual, place) OVER timeline + regr_slope(actual, place) OVER timeline * (place + 1)
            AS trend
    FROM numbered
    WINDOW timeline AS (PARTITION BY sector, energy_type ORDER BY period)
    QUALIFY place >= 3
), scores AS (
    SELECT sector, energy_type, method, avg(abs(outcome - forecast)) AS mae,
        arg_max(forecast, place) AS next_forecast
    FROM ahead UNPIVOT (forecast FOR method IN (sma, smoothing, trend))
    GROUP BY ALL
    HAVING count(outcome) > 0
)
SELECT * EXCLUDE (lowest),
    method = min(method) FILTER (mae <= lowest + 1e-6) OVER (PARTITION BY sector, energy_type) AS is_best
FROM (SELECT *, min(mae) OVER (PARTITION BY sector, energy_type) AS lowest FROM scores)
