-- The feedback as each format holds it. Only CSV loses the difference of empty and null.
SELECT 'csv' AS format, * REPLACE (nullif(module_name, '') AS module_name, nullif(comment, '') AS comment)
FROM module_feedback
UNION ALL SELECT 'json', * FROM module_feedback
UNION ALL SELECT 'parquet', * FROM module_feedback
