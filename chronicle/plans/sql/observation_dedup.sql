-- observation_dedup: One row per natural key with a value and a conflict flag.
WITH o AS (
    SELECT *, CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS v
    FROM indicator_obs
)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, min(v) AS Value, count(*) AS Rows, coalesce(min(v) <> max(v), false) AS Conflict
FROM o
GROUP BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1
