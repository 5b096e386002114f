-- The measures and alerts of the last hour's unhandled events.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM stream_events
), typed AS (
    SELECT *,
        if(json_type(document, '$.station') = 'VARCHAR', document ->> '$.station', NULL) AS station,
        try_cast((document -> '$.passenger_count')::VARCHAR AS DOUBLE) AS passenger_count,
        try_cast((document -> '$.price')::VARCHAR AS DOUBLE) AS price,
        try_cast((document -> '$.temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
        try_cast((document -> '$.psi')::VARCHAR AS DOUBLE) AS psi
    FROM documents
    WHERE processed = 0 AND json_type(document) = 'OBJECT'
        AND event_time >= (SELECT max(event_time) FROM stream_events) - INTERVAL 60 MINUTE
),
crowding AS (SELECT * FROM typed WHERE event_type = 'mrt_crowding'),
listings AS (SELECT coalesce(price, 0) AS price FROM typed WHERE event_type = 'housing_listing'),
weather AS (
    SELECT coalesce(temperature_c, 0) AS degrees, coalesce(psi, 0) AS psi
    FROM typed WHERE event_type = 'weather_update'
), measures (metric, station, value) AS (
    SELECT 'station_count', coalesce(station, 'Unknown'), count(*)::DOUBLE FROM crowding GROUP BY ALL
    UNION ALL SELECT 'crowding_count', NULL, count(*) FROM crowding
    UNION ALL SELECT 'total_passengers', NULL, sum(passenger_count) FROM crowding
    UNION ALL SELECT 'listing_count', NULL, count(*) FROM listings
    UNION ALL SELECT 'avg_price', NULL, round_even((favg(price)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100
        FROM listings
    UNION ALL SELECT 'weather_count', NULL, count(*) FROM weather
    UNION ALL SELECT 'avg_temp', NULL, round_even((favg(degrees)::DECIMAL(30, 8) * 10)::DOUBLE, 0) / 10
        FROM weather
    UNION ALL SELECT 'avg_psi', NULL, round_even(favg(psi)::DECIMAL(30, 8)::DOUBLE, 0) FROM weather
)
SELECT metric, station, coalesce(value, 0) AS value, CASE
    WHEN metric = 'total_passengers' AND value > 2000 THEN 'high_crowding'
    WHEN metric = 'avg_price' AND value > 700000 THEN 'price_spike'
    WHEN metric = 'avg_psi' AND value > 80 THEN 'poor_air_quality'
END AS alert
FROM measures
