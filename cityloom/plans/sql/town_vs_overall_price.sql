-- Each town's mean price beside the overall mean.
WITH means AS (
    SELECT town, count(*) AS txn_count, avg(price) AS mean,
        sum(sum(price)) OVER () / sum(count(price)) OVER () AS overall
    FROM (SELECT *, if(isfinite(resale_price), resale_price, NULL)::DECIMAL(38, 8) AS price FROM resale_flats)
    GROUP BY town
)
SELECT town, txn_count,
    round(mean::DECIMAL(38, 8), 0)::DOUBLE AS avg_price,
    round(overall::DECIMAL(38, 8), 0)::DOUBLE AS overall_avg,
    round((mean - overall)::DECIMAL(38, 8), 0)::DOUBLE AS diff
FROM means
