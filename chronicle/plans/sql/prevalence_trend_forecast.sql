-- prevalence_trend_forecast: Straight-line trend per state-topic series, projected a year ahead.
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
fit AS (
    SELECT Topic, LocationAbbr, count(*) AS Years,
           regr_slope(StateMean, YearStart) AS Slope, regr_intercept(StateMean, YearStart) AS Intercept,
           CAST(max(YearStart) + 1 AS INTEGER) AS ForecastYear
    FROM smeans
    GROUP BY Topic, LocationAbbr
    HAVING count(*) >= 3
)
SELECT Topic, LocationAbbr, Years, Slope, Intercept, ForecastYear, Intercept + Slope * ForecastYear AS Forecast
FROM fit
