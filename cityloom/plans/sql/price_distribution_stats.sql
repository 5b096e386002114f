-- The centre, spread and skew of prices in each town.
WITH prices AS (
    SELECT town, resale_price AS price, price - avg(price) OVER (PARTITION BY town) AS deviation
    FROM resale_flats WHERE town IS NOT NULL AND isfinite(resale_price)
)
SELECT town, count(*) AS price_count, avg(price) AS mean, quantile_cont(price, 0.5) AS median,
    var_pop(price) AS variance, stddev_pop(price) AS std,
    quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr,
    if(min(price) < max(price), avg(pow(deviation, 3)) / pow(stddev_pop(price), 3), NULL) AS skewness
FROM prices
GROUP BY town
