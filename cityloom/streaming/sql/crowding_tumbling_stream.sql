-- Crowding events and mean passengers per station and five minutes.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM stream_events
), typed AS (
    SELECT *,
        if(json_type(document, '$.station') = 'VARCHAR', document ->> '$.station', NULL) AS station,
        try_cast((document -> '$.passenger_count')::VARCHAR AS DOUBLE) AS passenger_count,
        try_cast(regexp_extract(
            document ->> '$.timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$'
        ) AS TIMESTAMP) AS occurred_at
    FROM documents WHERE event_type = 'mrt_crowding' AND json_type(document) = 'OBJECT'
)
SELECT time_bucket(INTERVAL 5 MINUTE, occurred_at) AS window_start, coalesce(station, 'Unknown') AS station,
    count(*) AS event_count, avg(coalesce(passenger_count, 0)) AS avg_passengers
FROM typed WHERE occurred_at IS NOT NULL
GROUP BY ALL
