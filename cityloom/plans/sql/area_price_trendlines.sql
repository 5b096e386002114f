-- The least-squares line of price on floor area for each flat type.
SELECT flat_type, count(*) AS row_count,
    if(count(DISTINCT floor_area_sqm) > 1, regr_slope(resale_price, floor_area_sqm), NULL) AS slope,
    if(count(DISTINCT floor_area_sqm) > 1, regr_intercept(resale_price, floor_area_sqm), NULL) AS intercept
FROM resale_flats
WHERE flat_type IS NOT NULL AND isfinite(floor_area_sqm) AND isfinite(resale_price)
GROUP BY flat_type
