-- raw_validation_summary: Rows failing each validation rule.
WITH f AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE YearStart IS NULL) AS year_missing,
           count(*) FILTER (WHERE YearEnd < YearStart) AS year_order,
           count(*) FILTER (WHERE LocationID IS NULL) AS location_missing,
           count(*) FILTER (WHERE LocationAbbr IS NULL) AS state_missing,
           count(*) FILTER (WHERE Topic IS NULL) AS topic_missing,
           count(*) FILTER (WHERE DataValue IS NOT NULL AND NOT regexp_full_match(DataValue, '\s*') AND NOT regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) AS value_unparseable,
           count(*) FILTER (WHERE LowConfidenceLimit > HighConfidenceLimit) AS limits_inverted
    FROM indicator_obs
)
SELECT 'year_missing' AS rule, CAST(year_missing AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'year_order' AS rule, CAST(year_order AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'location_missing' AS rule, CAST(location_missing AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'state_missing' AS rule, CAST(state_missing AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'topic_missing' AS rule, CAST(topic_missing AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'value_unparseable' AS rule, CAST(value_unparseable AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'limits_inverted' AS rule, CAST(limits_inverted AS BIGINT) AS failed_rows, CAST(total_rows AS BIGINT) AS total_rows FROM f
