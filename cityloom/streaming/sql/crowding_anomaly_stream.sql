-- Passenger counts over two deviations from the mean of their station's last 50.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM stream_events
), typed AS (
    SELECT *,
        if(json_type(document, '$.station') = 'VARCHAR', document ->> '$.station', NULL) AS station,
        try_cast((document -> '$.passenger_count')::VARCHAR AS DOUBLE) AS passenger_count
    FROM documents WHERE event_type = 'mrt_crowding' AND json_type(document) = 'OBJECT'
)
SELECT event_id, coalesce(station, 'Unknown') AS station, passenger_count,
    avg(passenger_count) OVER frame AS frame_mean,
    abs(passenger_count - frame_mean) / nullif(stddev_samp(passenger_count) OVER frame, 0) AS z_score
FROM typed WHERE passenger_count IS NOT NULL
WINDOW frame AS (PARTITION BY coalesce(station, 'Unknown') ORDER BY event_time, event_id ROWS 49 PRECEDING)
QUALIFY count(*) OVER frame >= 10 AND z_score > 2
