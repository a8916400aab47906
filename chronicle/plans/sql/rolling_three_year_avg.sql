-- rolling_three_year_avg: Three-year trailing mean of raw values per state and topic.
-- The window's raw values are pooled as per-year sums and counts; their ratio is the mean of the raw values.
WITH obs AS (
    SELECT YearStart, Topic, LocationAbbr,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue
    FROM indicator_obs
),
per_year AS (
    SELECT YearStart, Topic, LocationAbbr, sum(CAST(round(DataValue * 1000000) AS HUGEINT)) AS s, count(DataValue) AS n
    FROM obs
    WHERE YearStart IS NOT NULL
    GROUP BY YearStart, Topic, LocationAbbr
),
windowed AS (
    SELECT YearStart, Topic, LocationAbbr, sum(s) OVER w AS s3, sum(n) OVER w AS n3
    FROM per_year
    WINDOW w AS (PARTITION BY Topic, LocationAbbr ORDER BY YearStart RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT YearStart, Topic, LocationAbbr, CAST(sign(s3) * ((200 * abs(s3) + 1000000 * n3) // (2000000 * n3)) AS DOUBLE) / 100 AS Avg3y,
       CAST(n3 AS BIGINT) AS RecordCount3y
FROM windowed
