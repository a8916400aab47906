-- increase_streaks: Runs of three or more consecutive yearly increases.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
yearly AS (
    SELECT YearStart, Topic, LocationAbbr, CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100 AS YearlyAvgPrevalence,
           count(DataValue) AS RecordCount
    FROM obs
    GROUP BY YearStart, Topic, LocationAbbr
),
smeans AS (
    SELECT Topic, YearStart, LocationAbbr, YearlyAvgPrevalence AS StateMean
    FROM yearly
    WHERE YearStart IS NOT NULL AND Topic IS NOT NULL AND LocationAbbr IS NOT NULL AND YearlyAvgPrevalence IS NOT NULL
),
inc AS (
    SELECT s.Topic, s.LocationAbbr, s.YearStart
    FROM smeans s
    JOIN smeans p ON p.Topic = s.Topic AND p.LocationAbbr = s.LocationAbbr AND p.YearStart = s.YearStart - 1
    WHERE s.StateMean > p.StateMean
),
islands AS (
    SELECT *, YearStart - row_number() OVER (PARTITION BY Topic, LocationAbbr ORDER BY YearStart) AS g
    FROM inc
)
SELECT Topic, LocationAbbr, CAST(min(YearStart) - 1 AS INTEGER) AS StartYear, CAST(max(YearStart) AS INTEGER) AS EndYear,
       CAST(count(*) AS INTEGER) AS Increases
FROM islands
GROUP BY Topic, LocationAbbr, g
HAVING count(*) >= 3
