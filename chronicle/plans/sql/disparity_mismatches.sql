-- disparity_mismatches: Subgroup-versus-overall rows beyond the tolerance.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
demo AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question, DataValue,
           StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
    FROM obs
    WHERE StratificationCategory1 IN ('Race/Ethnicity', 'Age', 'Gender') AND DataValue IS NOT NULL
),
sums AS (
    SELECT Topic, LocationAbbr, YearStart, StratificationCategory, sum(DataValue) AS SumSubgroups
    FROM demo
    GROUP BY Topic, LocationAbbr, YearStart, StratificationCategory
),
overall AS (
    SELECT Topic, LocationAbbr, YearStart, DataValue AS OverallValue
    FROM obs
    WHERE StratificationCategory1 = 'Overall' AND DataValue IS NOT NULL
),
recon AS (
    SELECT s.Topic, s.LocationAbbr, s.YearStart, s.StratificationCategory, s.SumSubgroups, o.OverallValue,
           CAST(round(CAST(CAST(s.SumSubgroups - o.OverallValue AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS Diff
    FROM sums s
    LEFT JOIN overall o ON s.Topic = o.Topic AND s.LocationAbbr = o.LocationAbbr AND s.YearStart = o.YearStart
)
SELECT Topic, LocationAbbr, YearStart, StratificationCategory, SumSubgroups, OverallValue, Diff,
       abs(Diff) AS AbsDiff, abs(Diff) > 15.0 AS FlagLargeMismatch
FROM recon
WHERE abs(Diff) > 15.0
