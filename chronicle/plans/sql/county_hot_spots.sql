-- county_hot_spots: Getis-Ord score of every county and measure against the counties within 150 km.
WITH o AS (
    SELECT LocationID, QuestionID, DataValueTypeID,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS v
    FROM indicator_obs
),
counties AS (
    SELECT LocationID, radians(Latitude) AS lat, radians(Longitude) AS lon FROM location_lookup
    WHERE LocationType = 'County' AND Latitude IS NOT NULL AND Longitude IS NOT NULL
),
means AS (
    SELECT LocationID, QuestionID, DataValueTypeID, lat, lon, avg(v) AS y FROM o JOIN counties USING (LocationID)
    WHERE QuestionID IS NOT NULL AND DataValueTypeID IS NOT NULL AND v IS NOT NULL
    GROUP BY ALL
),
overall AS (
    SELECT QuestionID, DataValueTypeID, count(*) AS n, avg(y) AS m, stddev_pop(y) AS s FROM means GROUP BY ALL
),
around AS (
    SELECT a.LocationID, a.QuestionID, a.DataValueTypeID, a.y AS MeanValue, count(*) AS k, avg(b.y) AS near
    FROM means a JOIN means b USING (QuestionID, DataValueTypeID)
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 150
    GROUP BY ALL
)
SELECT LocationID, QuestionID, DataValueTypeID, MeanValue, k AS Neighbours, near AS NeighbourMean,
       CASE WHEN k < n AND s > 1e-12 * abs(m) THEN round((near - m) / (s * sqrt((n - k) / (k * (n - 1)))), 4) END AS Score
FROM around JOIN overall USING (QuestionID, DataValueTypeID)
