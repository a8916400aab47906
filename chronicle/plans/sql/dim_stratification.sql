-- dim_stratification: Distinct raw stratification pairs.
SELECT DISTINCT StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
FROM indicator_obs
