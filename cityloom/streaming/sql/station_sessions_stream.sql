-- Each station's bursts of crowding events, split by over 30 idle minutes.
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
), gaps AS (
    SELECT *, coalesce(station, 'Unknown') AS place,
        occurred_at > lag(occurred_at) OVER (PARTITION BY place ORDER BY occurred_at) + INTERVAL 30 MINUTE
            AS starts
    FROM typed WHERE occurred_at IS NOT NULL
)
SELECT place AS station, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS event_count,
    sum(coalesce(passenger_count, 0)) AS total_passengers
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY place ORDER BY occurred_at) AS burst FROM gaps)
GROUP BY place, burst
