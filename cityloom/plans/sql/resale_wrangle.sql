-- The positively priced resales with their date, unit price, band and mature-town flag.
SELECT resale_id, town,
    CASE WHEN regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
        THEN (month || '-01')::DATE
    END AS period,
    year(period)::INTEGER AS year, resale_price,
    resale_price / nullif(if(isfinite(floor_area_sqm), floor_area_sqm, NULL), 0) AS price_per_sqm,
    CASE
        WHEN resale_price <= 400000 THEN 'Budget'
        WHEN resale_price <= 600000 THEN 'Mid'
        WHEN resale_price <= 800000 THEN 'Premium'
        ELSE 'Luxury'
    END AS price_band,
    coalesce(town IN ('VELMOR QUAY', 'QUENTH QUAY', 'ORZEV QUAY', 'TAVRIN QUAY', 'ISKEL QUAY'), false)
        AS is_mature
FROM resale_flats
WHERE isfinite(resale_price) AND resale_price > 0
