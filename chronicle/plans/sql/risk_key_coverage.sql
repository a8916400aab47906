-- risk_key_coverage: Condition keys with a marker for a matching risk row.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
risk AS (
    SELECT LocationID, LocationAbbr, YearStart, Topic AS RiskTopic, Question AS RiskQuestion, DataValue AS RiskValue
    FROM obs
    WHERE Topic IN ('Nutrition, Physical Activity, and Weight Status', 'Physical Activity')
      AND (contains(lower(Question), 'physical inactivity') OR contains(lower(Question), 'inactive'))
      AND DataValue IS NOT NULL
),
cond AS (
    SELECT LocationID, LocationAbbr, YearStart, Topic AS ConditionTopic, Question AS ConditionQuestion,
           DataValue AS ConditionValue
    FROM obs
    WHERE Topic IN ('Diabetes', 'Cardiovascular Disease', 'Heart disease', 'Obesity') AND DataValue IS NOT NULL
),
keys AS (SELECT DISTINCT LocationID, LocationAbbr, YearStart FROM cond)
SELECT k.LocationID, k.LocationAbbr, k.YearStart,
       CAST(CASE WHEN EXISTS (
           SELECT 1 FROM risk r
           WHERE r.LocationID = k.LocationID AND r.LocationAbbr = k.LocationAbbr AND r.YearStart = k.YearStart
       ) THEN 1 ELSE 0 END AS INTEGER) AS HasRisk
FROM keys k
