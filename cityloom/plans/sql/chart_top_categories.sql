-- Each table's 20 categories with the highest mean.
WITH points (table_name, category, value) AS (
    SELECT 'resale_flats', month, floor_area_sqm FROM resale_flats
    UNION ALL SELECT 'station_usage', station_name, tap_in_count FROM station_usage
    UNION ALL SELECT 'area_population', planning_area, population_count FROM area_population
    UNION ALL SELECT 'school_enrollment', school_name, enrollment_count FROM school_enrollment
    UNION ALL SELECT 'energy_usage', sector, consumption_gwh FROM energy_usage
), means AS (
    SELECT table_name, category, avg(value::DECIMAL(38, 8)) AS mean_value
    FROM points WHERE category IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY mean_value DESC, category))::INTEGER AS bar_no,
    category, mean_value
FROM means
QUALIFY bar_no <= 20
