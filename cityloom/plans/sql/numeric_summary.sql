-- The count, mean, spread and exact quartiles of every measure.
WITH cells (table_name, column_name, number) AS (
    SELECT 'resale_flats', * FROM (
        SELECT COLUMNS([
            'floor_area_sqm', 'lease_commence_date', 'resale_price'
        ])::DOUBLE FROM (FROM resale_flats UNION ALL BY NAME SELECT NULL AS spare_row)
    ) UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'station_usage', * FROM (
        SELECT COLUMNS([
            'latitude', 'longitude', 'opening_year', 'is_interchange', 'year', 'month', 'tap_in_count',
            'tap_out_count', 'peak_hour_pct'
        ])::DOUBLE FROM (FROM station_usage UNION ALL BY NAME SELECT NULL AS spare_row)
    ) UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'area_population', * FROM (
        SELECT COLUMNS([
            'year', 'population_count', 'density_per_sqkm'
        ])::DOUBLE FROM (FROM area_population UNION ALL BY NAME SELECT NULL AS spare_row)
    ) UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'school_enrollment', * FROM (
        SELECT COLUMNS([
            'latitude', 'longitude', 'year', 'enrollment_count', 'num_classes', 'avg_class_size'
        ])::DOUBLE FROM (FROM school_enrollment UNION ALL BY NAME SELECT NULL AS spare_row)
    ) UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'energy_usage', * FROM (
        SELECT COLUMNS([
            'year', 'month', 'consumption_gwh', 'cost_million_sgd', 'carbon_emission_tonnes'
        ])::DOUBLE FROM (FROM energy_usage UNION ALL BY NAME SELECT NULL AS spare_row)
    ) UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT *, if(isfinite(number), number, NULL) AS value FROM cells)
GROUP BY ALL
