-- expected_state_count: Distinct state codes, NULL counted as one.
WITH expected AS (
    SELECT CAST(count(DISTINCT LocationAbbr) + max(CASE WHEN LocationAbbr IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS ExpectedStateCount
    FROM indicator_obs
)
SELECT ExpectedStateCount FROM expected
