-- Temperature and pollution per region over five minutes, every minute.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM stream_events
), typed AS (
    SELECT *,
        if(json_type(document, '$.region') = 'VARCHAR', document ->> '$.region', NULL) AS region,
        try_cast((document -> '$.temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
        try_cast((document -> '$.psi')::VARCHAR AS DOUBLE) AS psi,
        try_cast(regexp_extract(
            document ->> '$.timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$'
        ) AS TIMESTAMP) AS occurred_at
    FROM documents WHERE event_type = 'weather_update' AND json_type(document) = 'OBJECT'
)
SELECT date_trunc('minute', occurred_at) - to_minutes(back) AS window_start,
    coalesce(region, 'Unknown') AS region, count(*) AS event_count,
    avg(coalesce(temperature_c, 0)) AS avg_temp, avg(coalesce(psi, 0)) AS avg_psi
FROM (SELECT *, unnest(range(5)) AS back FROM typed WHERE occurred_at IS NOT NULL)
GROUP BY ALL
