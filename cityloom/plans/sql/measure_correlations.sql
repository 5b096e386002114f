-- Pearson's correlation between every two measures of each table, over the rows in which both are finite.
WITH cells AS (
    SELECT 'resale_flats' AS table_name, * FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS('^(floor_area_sqm|lease_commence_date|resale_price)$')::DOUBLE
        FROM resale_flats
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'station_usage', * FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS('itude$|year$|^month$|^is_interchange$|_count$|_pct$')::DOUBLE
        FROM station_usage
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'area_population', * FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS('^(year|population_count|density_per_sqkm)$')::DOUBLE
        FROM area_population
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'school_enrollment', * FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS('itude$|^year$|_count$|^num_classes$|_size$')::DOUBLE
        FROM school_enrollment
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'energy_usage', * FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (sector, energy_type))::DOUBLE FROM energy_usage
    ) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
),
pairs AS (
    SELECT table_name, a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (table_name, row_no)
    WHERE isfinite(a.value) AND isfinite(b.value)
),
measures AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('resale_flats', 'station_usage', 'area_population', 'school_enrollment', 'energy_usage')
        AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND NOT ends_with(column_name, '_id')
)
SELECT table_name, column_a, column_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
FROM measures a(table_name, column_a) JOIN measures b(table_name, column_b) USING (table_name)
LEFT JOIN pairs USING (table_name, column_a, column_b)
GROUP BY ALL
