-- disparity_gap: Highest and lowest demographic group means per topic, state, year and category.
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
groups AS (
    SELECT Topic, LocationAbbr, YearStart,
           array_to_string(list_transform(string_split(trim(StratificationCategory), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS StratificationCategory,
           array_to_string(list_transform(string_split(trim(Stratification), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS Grp,
           avg(DataValue) AS Mean
    FROM demo
    WHERE Stratification IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY Topic, LocationAbbr, YearStart, StratificationCategory ORDER BY Mean DESC, Grp) AS hi_rn,
           row_number() OVER (PARTITION BY Topic, LocationAbbr, YearStart, StratificationCategory ORDER BY Mean ASC, Grp) AS lo_rn,
           count(*) OVER (PARTITION BY Topic, LocationAbbr, YearStart, StratificationCategory) AS GroupCount
    FROM groups
)
SELECT h.Topic, h.LocationAbbr, h.YearStart, h.StratificationCategory, h.GroupCount,
       h.Grp AS HighGroup, h.Mean AS HighMean, l.Grp AS LowGroup, l.Mean AS LowMean,
       h.Mean - l.Mean AS Gap, CASE WHEN l.Mean <> 0 THEN h.Mean / l.Mean END AS Ratio
FROM ranked h
JOIN ranked l
  ON h.Topic IS NOT DISTINCT FROM l.Topic AND h.LocationAbbr IS NOT DISTINCT FROM l.LocationAbbr
 AND h.YearStart IS NOT DISTINCT FROM l.YearStart AND h.StratificationCategory IS NOT DISTINCT FROM l.StratificationCategory
WHERE h.hi_rn = 1 AND l.lo_rn = 1 AND h.GroupCount >= 2
