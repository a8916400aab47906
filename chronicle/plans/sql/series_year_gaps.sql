-- series_year_gaps: Missing years inside each state-topic series.
WITH seen AS (
    SELECT DISTINCT Topic, LocationAbbr, YearStart FROM indicator_obs WHERE YearStart IS NOT NULL
),
spans AS (
    SELECT Topic, LocationAbbr, min(YearStart) AS lo, max(YearStart) AS hi FROM seen GROUP BY Topic, LocationAbbr
),
candidates AS (
    SELECT Topic, LocationAbbr, unnest(range(lo + 1, hi)) AS MissingYear FROM spans WHERE hi - lo >= 2
)
SELECT c.Topic, c.LocationAbbr, CAST(c.MissingYear AS INTEGER) AS MissingYear
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM seen s
    WHERE s.Topic IS NOT DISTINCT FROM c.Topic AND s.LocationAbbr IS NOT DISTINCT FROM c.LocationAbbr
      AND s.YearStart = c.MissingYear
)
