-- The resales whose price lies outside the interquartile fences.
WITH prices AS (
    SELECT *, quantile_cont(resale_price, 0.25) OVER () AS q1, quantile_cont(resale_price, 0.75) OVER () AS q3
    FROM resale_flats WHERE isfinite(resale_price)
)
SELECT resale_id, town, resale_price, if(resale_price < q1, 'low', 'high') AS side,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM prices
WHERE resale_price NOT BETWEEN lower_fence AND upper_fence
