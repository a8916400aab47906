-- fact_disparities_pivot: Wide demographic means per topic, state and year.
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
)
PIVOT (
    SELECT Topic, LocationAbbr, YearStart,
           concat_ws('_', array_to_string(list_transform(string_split(trim(StratificationCategory), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' '), array_to_string(list_transform(string_split(trim(Stratification), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ')) AS PivotCol,
           CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100 AS Mean
    FROM demo
    GROUP BY ALL
)
ON PivotCol
USING first(Mean)
GROUP BY Topic, LocationAbbr, YearStart
