-- updates_upsert_merge: Observations after applying the latest revision per key.
WITH revs AS (
    SELECT *, lower(trim(change_type)) AS ch,
           row_number() OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 ORDER BY published_at DESC, update_id DESC) AS rn,
           count(*) OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1) AS Revisions
    FROM indicator_updates
),
winners AS (SELECT * FROM revs WHERE rn = 1)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, DataValue, DataValueAlt, CAST(NULL AS BIGINT) AS update_id
FROM indicator_obs o
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE o.YearStart IS NOT DISTINCT FROM w.YearStart AND o.YearEnd IS NOT DISTINCT FROM w.YearEnd AND o.LocationID IS NOT DISTINCT FROM w.LocationID AND o.QuestionID IS NOT DISTINCT FROM w.QuestionID AND o.DataValueTypeID IS NOT DISTINCT FROM w.DataValueTypeID AND o.StratificationCategoryID1 IS NOT DISTINCT FROM w.StratificationCategoryID1 AND o.StratificationID1 IS NOT DISTINCT FROM w.StratificationID1)
UNION ALL
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, DataValue, DataValueAlt, update_id
FROM winners
WHERE ch = 'upsert'
