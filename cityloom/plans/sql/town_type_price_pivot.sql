-- Mean prices with towns as rows and flat types as columns.
WITH means AS (
    SELECT town, flat_type, round_even(favg(resale_price)::DECIMAL(30, 8)::DOUBLE, 0) AS mean
    FROM resale_flats
    WHERE town IS NOT NULL AND isfinite(resale_price)
        AND flat_type IN ('MICRO', '1 BED', '2 BED', '3 BED', '4 BED', 'DUPLEX')
    GROUP BY ALL
)
SELECT town,
    max(mean) FILTER (flat_type = 'MICRO') AS micro,
    max(mean) FILTER (flat_type = '1 BED') AS bed_1,
    max(mean) FILTER (flat_type = '2 BED') AS bed_2,
    max(mean) FILTER (flat_type = '3 BED') AS bed_3,
    max(mean) FILTER (flat_type = '4 BED') AS bed_4,
    max(mean) FILTER (flat_type = 'DUPLEX') AS duplex
FROM means
GROUP BY town
