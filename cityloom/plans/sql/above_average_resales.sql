-- The resales priced above the mean, dearest first.
WITH priced AS (SELECT * FROM resale_flats WHERE isfinite(resale_price))
SELECT resale_id, town, flat_type, resale_price,
    row_number() OVER (ORDER BY resale_price DESC, resale_id) AS list_position
FROM priced
WHERE resale_price > (SELECT favg(resale_price) FROM priced)
