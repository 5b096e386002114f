-- Each month's rows before and after the redelivered months are replaced.
WITH delivered AS (
    SELECT month, resale_price, true AS reloaded FROM resale_resent
    WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month >= '0001'
), merged AS (
    SELECT * FROM delivered
    UNION ALL SELECT month, resale_price, false FROM resale_flats ANTI JOIN delivered USING (month)
)
SELECT month, reloaded,
    (SELECT count(*) FROM resale_flats old WHERE old.month IS NOT DISTINCT FROM merged.month) AS rows_before,
    count(*) AS rows_after,
    sum(resale_price) FILTER (isfinite(resale_price)) AS total_price
FROM merged
GROUP BY month, reloaded
