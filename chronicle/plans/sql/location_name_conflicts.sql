-- location_name_conflicts: Location ids spelled more than one way.
WITH p AS (
    SELECT DISTINCT LocationID, LocationDesc FROM indicator_obs
    WHERE LocationID IS NOT NULL AND LocationDesc IS NOT NULL
)
SELECT LocationID, count(*) AS DescCount, list_sort(list(LocationDesc)) AS Descriptions
FROM p
GROUP BY LocationID
HAVING count(*) >= 2
