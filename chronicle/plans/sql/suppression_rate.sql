-- suppression_rate: Share of suppressed rows per state and topic.
WITH s AS (
    SELECT LocationAbbr, Topic, count(*) AS Rows,
           count(*) FILTER (WHERE trim(DataValueFootnoteSymbol) = '~') AS SuppressedRows
    FROM indicator_obs
    GROUP BY LocationAbbr, Topic
)
SELECT LocationAbbr, Topic, Rows, SuppressedRows, CAST(round(CAST(CAST(CAST(SuppressedRows AS DOUBLE) / Rows * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS SuppressedPct
FROM s
