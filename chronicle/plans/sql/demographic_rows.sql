-- demographic_rows: Demographic rows with a value.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
demo AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question, DataValue,
           StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
    FROM obs
    WHERE StratificationCategory1 IN ('Race/Ethnicity', 'Age', 'Gender') AND DataValue IS NOT NULL
)
SELECT * FROM demo
