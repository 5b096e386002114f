-- Every integrity and price check on the inputs.
WITH resales AS (
    SELECT town, flat_type, nullif(resale_price, 'NaN') AS price, nullif(floor_area_sqm, 'NaN') AS area
    FROM resale_flats
), counts (table_name, check_name, found, severity) AS (
    SELECT 'resale_flats', 'row_count', count(*), 'pass' FROM resale_flats
    UNION ALL SELECT 'station_usage', 'row_count', count(*), 'pass' FROM station_usage
    UNION ALL SELECT 'area_population', 'row_count', count(*), 'pass' FROM area_population
    UNION ALL SELECT 'school_enrollment', 'row_count', count(*), 'pass' FROM school_enrollment
    UNION ALL SELECT 'energy_usage', 'row_count', count(*), 'pass' FROM energy_usage
    UNION ALL SELECT 'resale_flats', 'null:town', count(*) - count(town), 'warn'
        FROM resales
    UNION ALL SELECT 'resale_flats', 'null:flat_type', count(*) - count(flat_type), 'warn'
        FROM resales
    UNION ALL SELECT 'resale_flats', 'null:resale_price', count(*) - count(price), 'warn'
        FROM resales
    UNION ALL SELECT 'station_usage', 'null:station_name', count(*) - count(station_name), 'warn'
        FROM station_usage
    UNION ALL SELECT 'station_usage', 'null:year', count(*) - count(year), 'warn'
        FROM station_usage
    UNION ALL SELECT 'school_enrollment', 'null:school_name', count(*) - count(school_name), 'warn'
        FROM school_enrollment
    UNION ALL SELECT 'resale_flats', 'non_positive_price', count(*), 'fail' FROM resales WHERE price <= 0
    UNION ALL SELECT 'resale_flats', 'invalid_floor_area', count(*), 'fail'
        FROM resales WHERE area <= 0 OR area > 300
    UNION ALL SELECT 'resale_flats', 'missing_town', count(*), 'fail'
        FROM resales WHERE coalesce(town, '') = ''
)
SELECT table_name, check_name, found, if(found > 0, severity, 'pass') AS status FROM counts
UNION ALL SELECT 'land_use', 'row_count', NULL, 'error'
UNION ALL SELECT 'resale_flats', 'town_diversity', count(DISTINCT town),
    if(count(DISTINCT town) < 5, 'warn', 'pass') FROM resales
