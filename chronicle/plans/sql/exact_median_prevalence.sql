-- exact_median_prevalence: Exact quartiles per topic and year.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
)
SELECT Topic, YearStart, count(DataValue) AS Values,
       quantile_cont(DataValue, 0.25) AS P25, quantile_cont(DataValue, 0.5) AS Median,
       quantile_cont(DataValue, 0.75) AS P75
FROM obs
GROUP BY Topic, YearStart
HAVING count(DataValue) > 0
