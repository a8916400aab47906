-- fact_chronic_disease: Rows with a usable value, projected to seven columns.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
)
SELECT YearStart AS Year, LocationID, Topic, Question, DataValue AS Prevalence,
       StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
FROM obs
WHERE DataValue IS NOT NULL
