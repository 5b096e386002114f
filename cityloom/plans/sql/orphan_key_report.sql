-- The keys that match nothing in their parent table.
WITH crowding AS (
    SELECT if(json_valid(payload), payload, NULL) -> '$.station' AS station
    FROM stream_events WHERE event_type = 'mrt_crowding'
), orphans AS (
    SELECT 'resent_resale' AS relation, resale_id::VARCHAR AS key_value
    FROM resale_resent ANTI JOIN resale_flats USING (resale_id)
    UNION ALL SELECT 'resale_area', town
    FROM resale_flats ANTI JOIN area_population ON upper(town) = upper(planning_area)
    UNION ALL SELECT 'event_station', station ->> '$'
    FROM crowding ANTI JOIN station_usage ON (station ->> '$') = station_name
    WHERE json_type(station) = 'VARCHAR'
)
SELECT relation, key_value, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
