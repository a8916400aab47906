-- missing_flagged: Location id and topic groups with more than 20 percent missing values.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
missing AS (
    SELECT LocationID, Topic, count(*) AS TotalRows,
           count(*) FILTER (WHERE DataValue IS NULL) AS MissingRows,
           CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE DataValue IS NULL) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS MissingPct
    FROM obs
    GROUP BY LocationID, Topic
)
SELECT LocationID, Topic, TotalRows, MissingRows, MissingPct, MissingPct > 20.0 AS FlagMissingGt20Pct
FROM missing
WHERE MissingPct > 20.0
