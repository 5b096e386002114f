-- Each town's price level, the dearest town being 100.
WITH staged AS (
    SELECT town, count(price) AS prices, round_even((avg(price)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS mean
    FROM (SELECT *, if(isfinite(resale_price), resale_price, NULL)::DECIMAL(38, 8) AS price FROM resale_flats)
    WHERE town IS NOT NULL AND flat_type IS NOT NULL
    GROUP BY town, flat_type
), towns AS (
    SELECT town, avg(mean) AS avg_price, sum(prices)::BIGINT AS total_txns,
        100 * avg(mean) / nullif(max(avg(mean)) OVER (), 0) AS level
    FROM staged
    GROUP BY town
)
SELECT town, avg_price, total_txns, round_even((level::DECIMAL(30, 8) * 10)::DOUBLE, 0) / 10 AS price_index
FROM towns
