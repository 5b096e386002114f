-- Use, cost and carbon by year and sector, rounded half to even.
WITH readings AS (
    SELECT year, sector,
        if(isfinite(consumption_gwh), consumption_gwh, NULL)::DECIMAL(38, 8) AS gwh,
        if(isfinite(cost_million_sgd), cost_million_sgd, NULL)::DECIMAL(38, 8) AS cost,
        if(isfinite(carbon_emission_tonnes), carbon_emission_tonnes, NULL)::DECIMAL(38, 8) AS carbon
    FROM energy_usage
    WHERE year IS NOT NULL AND sector IS NOT NULL
)
SELECT year, sector,
    coalesce(round_even((sum(gwh)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100, 0) AS total_gwh,
    coalesce(round_even((sum(cost)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100, 0) AS total_cost,
    coalesce(round_even((sum(carbon)::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100, 0) AS total_carbon
FROM readings
GROUP BY ALL
