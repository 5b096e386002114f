-- How often each value occurs in each text column of the resales.
SELECT column_name, value, count(*) AS frequency, count(*) OVER (PARTITION BY column_name) AS distinct_count
FROM resale_flats UNPIVOT (
    value FOR column_name
    IN (month, town, flat_type, block, street_name, storey_range, flat_model, remaining_lease)
)
GROUP BY column_name, value
