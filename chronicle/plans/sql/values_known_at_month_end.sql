-- values_known_at_month_end: The value of each revised observation as it was known at the end of each month.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS month FROM indicator_updates
), known AS (
    SELECT u.*, month, row_number() OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1, month ORDER BY published_at DESC, update_id DESC) AS rn
    FROM months JOIN indicator_updates u ON u.ingested_at < month + INTERVAL 1 MONTH
)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1,
       last_day(month) AS MonthEnd,
       lower(trim(change_type)) AS Change,
       CASE WHEN lower(trim(change_type)) <> 'delete' AND regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS Value,
       published_at AS PublishedAt
FROM known
WHERE rn = 1
