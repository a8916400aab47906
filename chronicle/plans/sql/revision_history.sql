-- revision_history: Per revised key: revisions, presence in the release and final state.
WITH revs AS (
    SELECT *, lower(trim(change_type)) AS ch,
           row_number() OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 ORDER BY published_at DESC, update_id DESC) AS rn,
           count(*) OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1) AS Revisions
    FROM indicator_updates
),
winners AS (SELECT * FROM revs WHERE rn = 1),
base_keys AS (SELECT DISTINCT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 FROM indicator_obs)
SELECT w.YearStart, w.YearEnd, w.LocationID, w.QuestionID, w.DataValueTypeID, w.StratificationCategoryID1, w.StratificationID1, w.Revisions,
       EXISTS (SELECT 1 FROM base_keys b WHERE b.YearStart IS NOT DISTINCT FROM w.YearStart AND b.YearEnd IS NOT DISTINCT FROM w.YearEnd AND b.LocationID IS NOT DISTINCT FROM w.LocationID AND b.QuestionID IS NOT DISTINCT FROM w.QuestionID AND b.DataValueTypeID IS NOT DISTINCT FROM w.DataValueTypeID AND b.StratificationCategoryID1 IS NOT DISTINCT FROM w.StratificationCategoryID1 AND b.StratificationID1 IS NOT DISTINCT FROM w.StratificationID1) AS InBase,
       w.ch AS LatestChange,
       CASE WHEN w.ch = 'delete' THEN NULL ELSE CASE WHEN regexp_full_match(w.DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(w.DataValue) AS DOUBLE) END END AS LatestValue,
       w.published_at AS LatestPublishedAt
FROM winners w
