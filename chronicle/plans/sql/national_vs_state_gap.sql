-- national_vs_state_gap: State yearly mean against the national mean.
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
national AS (
    SELECT YearStart, Topic, CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100 AS NationalMean
    FROM obs
    GROUP BY YearStart, Topic
)
SELECT s.Topic, s.YearStart, s.LocationAbbr, s.StateMean, n.NationalMean,
       CAST(round(CAST(CAST(s.StateMean - n.NationalMean AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS Gap,
       CAST(round(CAST(CAST(s.StateMean - n.NationalMean AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) > 0 AS AboveNational
FROM smeans s
JOIN national n ON s.YearStart = n.YearStart AND s.Topic = n.Topic
WHERE n.NationalMean IS NOT NULL
