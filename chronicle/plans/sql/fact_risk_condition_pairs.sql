-- fact_risk_condition_pairs: Pairs of state and topic-pair groups with at least 30 pairs.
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
pairs AS (
    SELECT c.LocationID, c.LocationAbbr, c.YearStart, r.RiskTopic, r.RiskQuestion, r.RiskValue,
           c.ConditionTopic, c.ConditionQuestion, c.ConditionValue
    FROM cond c
    JOIN risk r ON c.LocationID = r.LocationID AND c.LocationAbbr = r.LocationAbbr AND c.YearStart = r.YearStart
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY LocationAbbr, RiskTopic, ConditionTopic) AS StatePairCount
    FROM pairs
    QUALIFY count(*) OVER (PARTITION BY LocationAbbr, RiskTopic, ConditionTopic) >= 30
)
SELECT * FROM kept
