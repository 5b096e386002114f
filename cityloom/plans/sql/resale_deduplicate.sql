-- The first copy of each resale with its number of copies.
SELECT *, count(*) OVER same AS copies
FROM resale_flats
WINDOW same AS (
    PARTITION BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
        lease_commence_date, remaining_lease, resale_price
)
QUALIFY resale_id = min(resale_id) OVER same
