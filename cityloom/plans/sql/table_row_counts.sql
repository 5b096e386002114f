-- The number of rows in each input table, and in all of them.
WITH counts (table_name, size) AS (
    SELECT 'resale_flats', count(*) FROM resale_flats
    UNION ALL SELECT 'resale_resent', count(*) FROM resale_resent
    UNION ALL SELECT 'station_usage', count(*) FROM station_usage
    UNION ALL SELECT 'area_population', count(*) FROM area_population
    UNION ALL SELECT 'school_enrollment', count(*) FROM school_enrollment
    UNION ALL SELECT 'energy_usage', count(*) FROM energy_usage
    UNION ALL SELECT 'module_feedback', count(*) FROM module_feedback
    UNION ALL SELECT 'stream_events', count(*) FROM stream_events
    UNION ALL SELECT 'data_files', count(*) FROM data_files
    UNION ALL SELECT 'web_responses', count(*) FROM web_responses
    UNION ALL SELECT 'city_texts', count(*) FROM city_texts
    UNION ALL SELECT 'scene_images', count(*) FROM scene_images
)
SELECT table_name, count(*) AS table_count, sum(size)::BIGINT AS row_count FROM counts GROUP BY ROLLUP (table_name)
