-- prevalence_rollup: Means and record counts at four grouping levels.
WITH obs AS (
    SELECT YearStart, Topic, LocationAbbr,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue
    FROM indicator_obs
)
SELECT 'topic_state_year' AS Level, Topic, LocationAbbr, YearStart,
       count(DataValue) AS Records, CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100 AS MeanValue
FROM obs GROUP BY Topic, LocationAbbr, YearStart
UNION ALL
SELECT 'topic_year', Topic, NULL, YearStart, count(DataValue), CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100
FROM obs GROUP BY Topic, YearStart
UNION ALL
SELECT 'topic', Topic, NULL, NULL, count(DataValue), CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100
FROM obs GROUP BY Topic
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(DataValue), CAST(sign(sum(DataValue)) * ((200 * abs(sum(CAST(round(DataValue * 1000000) AS HUGEINT))) + 1000000 * count(DataValue)) // (2000000 * count(DataValue))) AS DOUBLE) / 100
FROM obs
