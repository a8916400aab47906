WITH revisions AS (
    SELECT DISTINCT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID,
        StratificationCategoryID1, StratificationID1, published_at
    FROM indicator_updates
    WHERE epoch_us(ingested_at) - epoch_us(published_at) <= 7 * 86400000000
), marked AS (
    SELECT LocationID, published_at,
        CASE WHEN epoch_us(published_at) - epoch_us(lag(published_at) OVER place) <= 72 * 3600000000
            THEN 0 ELSE 1 END AS starts
    FROM revisions
    WINDOW place AS (PARTITION BY LocationID ORDER BY published_at)
), numbered AS (
    SELECT LocationID, published_at, sum(starts) OVER (PARTITION BY LocationID ORDER BY published_at) AS burst
    FROM marked
)
SELECT LocationID, min(published_at) AS FirstPublished, max(published_at) AS LastPublished, count(*) AS Revisions
FROM numbered
GROUP BY LocationID, burst
