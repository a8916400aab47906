-- duplicate_key_report: Natural keys held by two or more rows.
WITH o AS (
    SELECT *, CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS v
    FROM indicator_obs
)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1,
       count(*) AS Rows,
       count(DISTINCT row(YearStart, YearEnd, LocationAbbr, LocationDesc, DataSource, Topic, Question, Response, DataValueUnit, DataValueType, DataValue, DataValueAlt, DataValueFootnoteSymbol, DatavalueFootnote, LowConfidenceLimit, HighConfidenceLimit, StratificationCategory1, Stratification1, StratificationCategory2, Stratification2, Geolocation, LocationID, TopicID, QuestionID, ResponseID, DataValueTypeID, StratificationCategoryID1, StratificationID1)) AS DistinctRows,
       count(DISTINCT v) AS DistinctValues
FROM o
GROUP BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1
HAVING count(*) >= 2
