-- Prices of the towns and town-type groups with enough resales.
WITH resales AS (SELECT *, if(isfinite(resale_price), resale_price, NULL) AS price FROM resale_flats)
SELECT 'town' AS grain, town, NULL::VARCHAR AS flat_type, count(*) AS txn_count,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM resales GROUP BY town HAVING count(*) >= 2
UNION ALL
SELECT 'town_type', town, flat_type, count(*), avg(price), min(price), max(price)
FROM resales GROUP BY town, flat_type HAVING count(*) > 100
