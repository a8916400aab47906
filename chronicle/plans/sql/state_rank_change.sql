-- state_rank_change: State rank per topic and year with the change from the previous year.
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
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY Topic, YearStart ORDER BY StateMean DESC) AS INTEGER) AS Rank
    FROM smeans
)
SELECT r.Topic, r.YearStart, r.LocationAbbr, r.Rank, p.Rank AS PrevRank, CAST(p.Rank - r.Rank AS INTEGER) AS RankChange
FROM ranked r
LEFT JOIN ranked p ON p.Topic = r.Topic AND p.LocationAbbr = r.LocationAbbr AND p.YearStart = r.YearStart - 1
