-- gender_gap_trend: Male minus female mean per topic, state and year, with its change.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
gender AS (
    SELECT Topic, LocationAbbr, YearStart,
           avg(DataValue) FILTER (WHERE array_to_string(list_transform(string_split(trim(Stratification1), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') = 'Male') AS MaleMean,
           avg(DataValue) FILTER (WHERE array_to_string(list_transform(string_split(trim(Stratification1), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') = 'Female') AS FemaleMean
    FROM obs
    WHERE StratificationCategory1 = 'Gender' AND DataValue IS NOT NULL
    GROUP BY Topic, LocationAbbr, YearStart
),
both_groups AS (
    SELECT *, MaleMean - FemaleMean AS Gap FROM gender WHERE MaleMean IS NOT NULL AND FemaleMean IS NOT NULL
)
SELECT Topic, LocationAbbr, YearStart, MaleMean, FemaleMean, Gap,
       lag(Gap) OVER (PARTITION BY Topic, LocationAbbr ORDER BY YearStart NULLS FIRST) AS PrevGap,
       Gap - lag(Gap) OVER (PARTITION BY Topic, LocationAbbr ORDER BY YearStart NULLS FIRST) AS GapChange
FROM both_groups
