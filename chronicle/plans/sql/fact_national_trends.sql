-- fact_national_trends: Yearly topic mean over all rows, with change.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
national AS (
    SELECT YearStart, Topic, CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100 AS NationalAvgPrevalence, count(DataValue) AS TotalRecords
    FROM obs
    GROUP BY YearStart, Topic
),
lagged AS (
    SELECT *, lag(NationalAvgPrevalence) OVER (PARTITION BY Topic ORDER BY YearStart NULLS FIRST) AS PrevYearPrevalence
    FROM national
)
SELECT YearStart, Topic, NationalAvgPrevalence, TotalRecords, PrevYearPrevalence,
       CAST(round(CAST(CAST(NationalAvgPrevalence - PrevYearPrevalence AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS YoY_Change,
       CAST(round(CAST(CAST(CASE WHEN PrevYearPrevalence <> 0 THEN (NationalAvgPrevalence - PrevYearPrevalence) / PrevYearPrevalence * 100 END AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS YoY_ChangePercent
FROM lagged
ORDER BY Topic NULLS FIRST, YearStart NULLS FIRST
