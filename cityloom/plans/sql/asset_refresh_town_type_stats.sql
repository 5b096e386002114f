-- Prices and mean area by town and flat type, rounded half to even.
WITH resales AS (
    SELECT *,
        if(isfinite(resale_price), resale_price, NULL)::DECIMAL(38, 8) AS price,
        if(isfinite(floor_area_sqm), floor_area_sqm, NULL)::DECIMAL(38, 8) AS area
    FROM resale_flats
)
SELECT town, flat_type, count(price) AS txn_count,
    round_even((avg(price)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS avg_price,
    round_even((min(price)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS min_price,
    round_even((max(price)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS max_price,
    round_even((avg(area)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS avg_area
FROM resales
WHERE town IS NOT NULL AND flat_type IS NOT NULL
GROUP BY ALL
