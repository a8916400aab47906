-- updates_stream_latest: Current upserted revision per key, as the streaming upkeep maintains it.
WITH revs AS (
    SELECT *, lower(trim(change_type)) AS ch,
           row_number() OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 ORDER BY published_at DESC, update_id DESC) AS rn,
           count(*) OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1) AS Revisions
    FROM indicator_updates
),
winners AS (SELECT * FROM revs WHERE rn = 1)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, DataValue, published_at, update_id
FROM winners
WHERE ch = 'upsert'
