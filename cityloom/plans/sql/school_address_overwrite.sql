-- Each school's current address, the one before it and the year of the move.
WITH sightings AS (
    SELECT *, lag(address) OVER timeline AS address_before, row_number() OVER timeline AS place
    FROM school_enrollment
    WHERE school_name IS NOT NULL AND year IS NOT NULL AND address IS NOT NULL
    WINDOW timeline AS (PARTITION BY school_name ORDER BY year, enrollment_id)
)
SELECT school_name, last(address ORDER BY place) AS address, last(postal_code ORDER BY place) AS postal_code,
    last(address_before ORDER BY place) FILTER (address IS DISTINCT FROM address_before) AS previous_address,
    max(year) FILTER (address IS DISTINCT FROM address_before) AS since_year
FROM sightings
GROUP BY school_name
