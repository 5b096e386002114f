-- The first 500 of the resales above 500,000, dearest first.
SELECT (row_number() OVER (ORDER BY resale_price DESC, resale_id))::INTEGER AS row_no,
    resale_id, town, flat_type, resale_price, count(*) OVER () > 500 AS truncated
FROM resale_flats
WHERE isfinite(resale_price) AND resale_price > 500000
QUALIFY row_no <= 500
