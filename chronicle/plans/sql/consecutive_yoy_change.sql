-- consecutive_yoy_change: State yearly means with change against the preceding calendar year.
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
prev AS (
    SELECT y.*, p.YearlyAvgPrevalence AS PrevYearPrevalence
    FROM yearly y
    LEFT JOIN yearly p
      ON p.Topic IS NOT DISTINCT FROM y.Topic
     AND p.LocationAbbr IS NOT DISTINCT FROM y.LocationAbbr
     AND p.YearStart = y.YearStart - 1
)
SELECT YearStart, Topic, LocationAbbr, YearlyAvgPrevalence, RecordCount, PrevYearPrevalence,
       CAST(round(CAST(CAST(YearlyAvgPrevalence - PrevYearPrevalence AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS YoY_Change,
       CAST(round(CAST(CAST(CASE WHEN PrevYearPrevalence <> 0 THEN (YearlyAvgPrevalence - PrevYearPrevalence) / PrevYearPrevalence * 100 END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS YoY_ChangePercent
FROM prev
