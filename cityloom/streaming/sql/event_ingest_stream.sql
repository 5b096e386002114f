-- Every event with its typed payload fields.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM stream_events
), typed AS (
    SELECT *,
        if(json_type(document, '$.station') = 'VARCHAR', document ->> '$.station', NULL) AS station,
        try_cast((document -> '$.passenger_count')::VARCHAR AS DOUBLE) AS passenger_count,
        try_cast((document -> '$.price')::VARCHAR AS DOUBLE) AS price,
        try_cast((document -> '$.temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
        try_cast((document -> '$.psi')::VARCHAR AS DOUBLE) AS psi,
        try_cast(regexp_extract(
            document ->> '$.timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$'
        ) AS TIMESTAMP) AS occurred_at
    FROM documents
)
SELECT event_id, event_type, source, event_time,
    coalesce(json_type(document) = 'OBJECT', false) AS payload_ok,
    occurred_at, station, passenger_count, price, temperature_c, psi
FROM typed
