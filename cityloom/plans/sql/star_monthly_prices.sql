-- Prices of the resale facts by town and month.
WITH facts AS (
    SELECT town, month AS sale_month, resale_price,
        CASE WHEN isfinite(floor_area_sqm) AND floor_area_sqm > 0
            THEN round_even(((resale_price / floor_area_sqm)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100
            ELSE 0
        END::DECIMAL(38, 2) AS per_sqm
    FROM resale_flats
    WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
        AND town IS NOT NULL AND flat_type IS NOT NULL AND isfinite(resale_price)
)
SELECT town, sale_month[:4]::INTEGER AS year, sale_month[6:]::INTEGER AS month, count(*) AS transaction_count,
    round(favg(resale_price)::DECIMAL(38, 8), 0)::DOUBLE AS avg_price,
    min(resale_price) AS min_price, max(resale_price) AS max_price,
    round(avg(per_sqm)::DECIMAL(38, 8), 2)::DOUBLE AS avg_price_sqm
FROM facts
GROUP BY ALL
