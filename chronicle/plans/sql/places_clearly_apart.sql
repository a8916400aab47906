-- places_clearly_apart: How many comparable places lie wholly above or below each place's confidence interval.
WITH places AS (
    SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, LocationType,
           min(least(LowConfidenceLimit, HighConfidenceLimit)) AS Low, max(greatest(LowConfidenceLimit, HighConfidenceLimit)) AS High
    FROM indicator_obs JOIN location_lookup USING (LocationID)
    WHERE LowConfidenceLimit IS NOT NULL AND HighConfidenceLimit IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, count(*) - 1 AS Peers, count(*) FILTER (o.Low > p.High) AS Above, count(*) FILTER (o.High < p.Low) AS Below
FROM places p JOIN places o
  ON p.LocationType = o.LocationType
 AND p.YearStart IS NOT DISTINCT FROM o.YearStart AND p.YearEnd IS NOT DISTINCT FROM o.YearEnd
 AND p.QuestionID IS NOT DISTINCT FROM o.QuestionID AND p.DataValueTypeID IS NOT DISTINCT FROM o.DataValueTypeID
 AND p.StratificationCategoryID1 IS NOT DISTINCT FROM o.StratificationCategoryID1 AND p.StratificationID1 IS NOT DISTINCT FROM o.StratificationID1
GROUP BY ALL
