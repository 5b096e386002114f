-- The resales after correcting one town's month and deleting negative prices.
WITH marked AS (
    SELECT *, coalesce(town = 'VELMOR QUAY' AND month = '2024-01', false) AS updated FROM resale_flats
)
SELECT resale_id, month, town, if(updated, 660000, resale_price) AS resale_price, updated
FROM marked
WHERE updated OR NOT coalesce(marked.resale_price < 0, false)
