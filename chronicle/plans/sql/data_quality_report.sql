-- data_quality_report: Record volume, state coverage and status per year and topic.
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
expected AS (
    SELECT CAST(count(DISTINCT LocationAbbr) + max(CASE WHEN LocationAbbr IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS ExpectedStateCount
    FROM indicator_obs
),
dqr AS (
    SELECT YearStart, Topic, CAST(sum(RecordCount) AS BIGINT) AS TotalRecords,
           count(DISTINCT LocationAbbr) AS StateCount,
           CASE WHEN sum(RecordCount) < 1000 THEN 'LOW_RECORDS'
                WHEN count(DISTINCT LocationAbbr) < (SELECT ExpectedStateCount FROM expected) THEN 'MISSING_STATES'
                ELSE 'VALID' END AS QualityStatus
    FROM yearly
    GROUP BY YearStart, Topic
)
SELECT * FROM dqr ORDER BY YearStart NULLS FIRST, Topic NULLS FIRST
