-- Every resale's rank by price in its town, beside the town's mean.
SELECT resale_id, town, flat_type, price AS resale_price,
    rank() OVER (PARTITION BY town ORDER BY price DESC NULLS LAST) AS price_rank,
    round((avg(price::DECIMAL(38, 8)) OVER (PARTITION BY town))::DECIMAL(38, 8), 0)::DOUBLE AS town_avg
FROM (SELECT *, if(isfinite(resale_price), resale_price, NULL) AS price FROM resale_flats)
