-- location_reference_check: Observation location ids unknown to the lookup or with another state code.
SELECT o.LocationID,
       CASE WHEN l.LocationID IS NULL THEN 'unknown_id' ELSE 'state_mismatch' END AS Issue,
       count(*) AS Rows
FROM indicator_obs o
LEFT JOIN location_lookup l ON o.LocationID = l.LocationID
WHERE o.LocationID IS NOT NULL
  AND (l.LocationID IS NULL OR (o.LocationAbbr IS NOT NULL AND o.LocationAbbr <> l.LocationAbbr))
GROUP BY ALL
