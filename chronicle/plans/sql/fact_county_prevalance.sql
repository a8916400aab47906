-- fact_county_prevalance: Location prevalence with the completeness figures of its id and topic.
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
),
prev AS (
    SELECT LocationDesc, LocationID, LocationAbbr, Topic, CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100 AS AvgPrevalance
    FROM obs
    GROUP BY LocationDesc, LocationID, LocationAbbr, Topic
)
SELECT p.LocationID, p.Topic, p.LocationDesc, p.LocationAbbr, p.AvgPrevalance,
       m.MissingPct, m.MissingPct > 20.0 AS FlagMissingGt20Pct
FROM prev p
LEFT JOIN missing m ON p.LocationID = m.LocationID AND p.Topic = m.Topic
