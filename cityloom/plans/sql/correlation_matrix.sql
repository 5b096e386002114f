-- Pearson and Spearman correlations over the pairwise complete resales.
WITH cells AS (
    SELECT resale_id, name, if(isfinite(value), value, NULL) AS value
    FROM (
        SELECT * REPLACE (row_number() OVER () AS resale_id, lease_commence_date::DOUBLE AS lease_commence_date)
        FROM (FROM resale_flats UNION ALL BY NAME SELECT NULL AS resale_id)
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (floor_area_sqm, lease_commence_date, resale_price))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (resale_id)
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY column_a, column_b ORDER BY x NULLS LAST),
        by_y AS (PARTITION BY column_a, column_b ORDER BY y NULLS LAST)
)
SELECT column_a, column_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank) FILTER (x IS NOT NULL), NULL) AS spearman
FROM ranked
GROUP BY ALL
