-- risk_rows: Physical-inactivity risk rows with a value.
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
)
SELECT * FROM risk
