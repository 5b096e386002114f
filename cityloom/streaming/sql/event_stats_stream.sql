-- Counts of all and of processed events, by type and in total.
SELECT grouping(event_type) = 1 AS is_total, event_type, count(*) AS event_count,
    count(*) FILTER (processed = 1) AS processed_count
FROM stream_events
GROUP BY ROLLUP (event_type)
