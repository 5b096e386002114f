-- The crowding, price and air-quality alerts of every five minutes.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM stream_events
), typed AS (
    SELECT *,
        try_cast((document -> '$.passenger_count')::VARCHAR AS DOUBLE) AS passenger_count,
        try_cast((document -> '$.price')::VARCHAR AS DOUBLE) AS price,
        try_cast((document -> '$.psi')::VARCHAR AS DOUBLE) AS psi
    FROM documents WHERE json_type(document) = 'OBJECT'
), windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, event_type,
        sum(passenger_count) AS passengers,
        round_even(((favg(coalesce(price, 0)))::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS mean_price,
        round_even((favg(coalesce(psi, 0)))::DECIMAL(30, 8)::DOUBLE, 0) AS mean_psi
    FROM typed GROUP BY ALL
)
SELECT window_start, 'high_crowding' AS alert_type, 'warning' AS severity, passengers AS value,
    printf('Stations counted %.0f passengers', passengers) AS message
FROM windows WHERE event_type = 'mrt_crowding' AND passengers > 2000
UNION ALL
SELECT window_start, 'price_spike', 'info', mean_price, printf('Listings ask %.2f on average', mean_price)
FROM windows WHERE event_type = 'housing_listing' AND mean_price > 700000
UNION ALL
SELECT window_start, 'poor_air_quality', 'warning', mean_psi, printf('The pollution index averages %.0f', mean_psi)
FROM windows WHERE event_type = 'weather_update' AND mean_psi > 80
