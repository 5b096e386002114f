-- The resales as CSV can hold them: empty text and non-finite numbers are null.
SELECT * REPLACE (
    nullif(month, '') AS month,
    nullif(town, '') AS town,
    nullif(flat_type, '') AS flat_type,
    nullif(block, '') AS block,
    nullif(street_name, '') AS street_name,
    nullif(storey_range, '') AS storey_range,
    nullif(flat_model, '') AS flat_model,
    nullif(remaining_lease, '') AS remaining_lease,
    if(isfinite(floor_area_sqm), floor_area_sqm, NULL) AS floor_area_sqm,
    if(isfinite(resale_price), resale_price, NULL) AS resale_price
)
FROM resale_flats
