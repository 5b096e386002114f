-- Resales per equal-width bin of floor area and flat type.
WITH areas AS (
    SELECT flat_type, floor_area_sqm AS area, min(area) OVER () AS lowest, max(area) OVER () - lowest AS span
    FROM resale_flats WHERE isfinite(floor_area_sqm)
), binned AS (
    SELECT *, if(span = 0, 0, least(floor(20 * (area - lowest) / span), 19))::INTEGER AS bin_no FROM areas
)
SELECT flat_type, bin_no, lowest + span * bin_no / 20 AS bin_low,
    lowest + span * (bin_no + 1) / 20 AS bin_high, count(*) AS row_count
FROM binned
GROUP BY ALL
