-- observation_versions: Every version of every revised key with the time for which it holds.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, published_at ORDER BY update_id DESC) AS rn
    FROM indicator_updates
)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, published_at AS ValidFrom,
       lead(published_at) OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 ORDER BY published_at) AS ValidTo,
       lower(trim(change_type)) AS Change,
       CASE WHEN lower(trim(change_type)) <> 'delete' AND regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS Value
FROM ranked
WHERE rn = 1
