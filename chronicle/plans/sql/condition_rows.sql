-- condition_rows: Chronic-condition rows with a value.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
cond AS (
    SELECT LocationID, LocationAbbr, YearStart, Topic AS ConditionTopic, Question AS ConditionQuestion,
           DataValue AS ConditionValue
    FROM obs
    WHERE Topic IN ('Diabetes', 'Cardiovascular Disease', 'Heart disease', 'Obesity') AND DataValue IS NOT NULL
)
SELECT * FROM cond
