-- The resales after merging the latest resent row of each id.
WITH winners AS (
    SELECT * EXCLUDE (resend_id) FROM resale_resent
    WHERE resale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resale_id ORDER BY resend_id DESC) = 1
)
SELECT *, 'kept' AS action FROM resale_flats WHERE resale_id NOT IN (SELECT resale_id FROM winners)
UNION ALL BY NAME
SELECT *, if(resale_id IN (SELECT resale_id FROM resale_flats), 'updated', 'inserted') AS action FROM winners
