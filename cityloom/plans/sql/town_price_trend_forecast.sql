-- The linear trend of monthly prices for each town and flat type.
WITH points AS (
    SELECT town, flat_type, (month || '-01')::DATE AS period, avg(resale_price) AS actual,
        row_number() OVER (PARTITION BY town, flat_type ORDER BY month) - 1 AS place
    FROM resale_flats
    WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
        AND town IS NOT NULL AND flat_type IS NOT NULL AND isfinite(resale_price)
    GROUP BY town, flat_type, month
), lines AS (
    SELECT town, flat_type, regr_slope(actual, place) AS slope, regr_intercept(actual, place) AS intercept,
        count(*) AS n
    FROM points GROUP BY ALL HAVING n >= 3
)
SELECT town, flat_type, period, actual, intercept + slope * place AS trend, slope, intercept,
    avg(abs(actual - trend)) OVER (PARTITION BY town, flat_type) AS mae,
    intercept + slope * n AS next_forecast
FROM points JOIN lines USING (town, flat_type)
