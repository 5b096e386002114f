-- The role, missing values and distinct values of every column.
WITH cells (table_name, column_name, text) AS (
    SELECT 'resale_flats', * FROM (SELECT COLUMNS(*)::VARCHAR FROM resale_flats)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'station_usage', * FROM (SELECT COLUMNS(*)::VARCHAR FROM station_usage)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'area_population', * FROM (SELECT COLUMNS(*)::VARCHAR FROM area_population)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'school_enrollment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM school_enrollment)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'energy_usage', * FROM (SELECT COLUMNS(*)::VARCHAR FROM energy_usage)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
), typed AS (
    SELECT c.table_name, c.column_name, ordinal_position::INTEGER AS column_no, cells.column_name AS cell,
        CASE data_type WHEN 'VARCHAR' THEN 'categorical' WHEN 'TIMESTAMP' THEN 'temporal' ELSE 'numeric' END
            AS role,
        if(data_type = 'DOUBLE' AND text IN ('nan', '-nan'), NULL, text) AS value
    FROM information_schema.columns c LEFT JOIN cells USING (table_name, column_name)
    WHERE c.table_name IN
        ('resale_flats', 'station_usage', 'area_population', 'school_enrollment', 'energy_usage')
)
SELECT table_name, column_name, column_no, role, count(cell) AS row_count,
    count(cell) - count(value) AS null_count, 100 * null_count / nullif(row_count, 0) AS null_pct,
    count(DISTINCT value) AS distinct_count
FROM typed
GROUP BY table_name, column_name, column_no, role
