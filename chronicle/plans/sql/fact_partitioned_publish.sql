-- fact_partitioned_publish: Rows per (Year, Topic) folder of the partitioned observation fact.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
)
SELECT YearStart AS Year, Topic, count(*) AS row_count
FROM obs
WHERE DataValue IS NOT NULL
GROUP BY ALL
