-- release_comparison: Observations that a revised release adds, removes or changes, and in which columns.
WITH winners AS (
    SELECT * FROM indicator_updates
    QUALIFY row_number() OVER (PARTITION BY YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 ORDER BY published_at DESC, update_id DESC) = 1
), revised_keys AS (
    SELECT DISTINCT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1 FROM indicator_updates
), sides AS (
    -- Only keys with revisions can differ.
    SELECT true AS old, o.* FROM indicator_obs o SEMI JOIN revised_keys k
      ON o.YearStart IS NOT DISTINCT FROM k.YearStart AND o.YearEnd IS NOT DISTINCT FROM k.YearEnd AND o.LocationID IS NOT DISTINCT FROM k.LocationID AND o.QuestionID IS NOT DISTINCT FROM k.QuestionID AND o.DataValueTypeID IS NOT DISTINCT FROM k.DataValueTypeID AND o.StratificationCategoryID1 IS NOT DISTINCT FROM k.StratificationCategoryID1 AND o.StratificationID1 IS NOT DISTINCT FROM k.StratificationID1
    UNION ALL BY NAME
    SELECT false AS old, * EXCLUDE (update_id, change_type, published_at, ingested_at) FROM winners WHERE lower(trim(change_type)) = 'upsert'
), compared AS (
    SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1,
        count(*) FILTER (old) AS BaseRows,
        count(*) FILTER (NOT old) AS RevisedRows,
        coalesce(list_sort(array_agg(DISTINCT DataValue) FILTER (old AND DataValue IS NOT NULL)), []) AS OldValues,
        max(DataValue) FILTER (NOT old) AS NewValue,
        list_filter([
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DataSource, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DataSource, '')) FILTER (NOT old)) THEN 'DataSource' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DataValue, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DataValue, '')) FILTER (NOT old)) THEN 'DataValue' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DataValueAlt, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DataValueAlt, '')) FILTER (NOT old)) THEN 'DataValueAlt' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DataValueFootnoteSymbol, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DataValueFootnoteSymbol, '')) FILTER (NOT old)) THEN 'DataValueFootnoteSymbol' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DataValueType, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DataValueType, '')) FILTER (NOT old)) THEN 'DataValueType' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DataValueUnit, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DataValueUnit, '')) FILTER (NOT old)) THEN 'DataValueUnit' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || DatavalueFootnote, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || DatavalueFootnote, '')) FILTER (NOT old)) THEN 'DatavalueFootnote' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || Geolocation, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || Geolocation, '')) FILTER (NOT old)) THEN 'Geolocation' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || HighConfidenceLimit, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || HighConfidenceLimit, '')) FILTER (NOT old)) THEN 'HighConfidenceLimit' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || LocationAbbr, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || LocationAbbr, '')) FILTER (NOT old)) THEN 'LocationAbbr' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || LocationDesc, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || LocationDesc, '')) FILTER (NOT old)) THEN 'LocationDesc' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || LowConfidenceLimit, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || LowConfidenceLimit, '')) FILTER (NOT old)) THEN 'LowConfidenceLimit' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || Question, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || Question, '')) FILTER (NOT old)) THEN 'Question' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || Response, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || Response, '')) FILTER (NOT old)) THEN 'Response' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || ResponseID, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || ResponseID, '')) FILTER (NOT old)) THEN 'ResponseID' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || Stratification1, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || Stratification1, '')) FILTER (NOT old)) THEN 'Stratification1' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || Stratification2, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || Stratification2, '')) FILTER (NOT old)) THEN 'Stratification2' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || StratificationCategory1, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || StratificationCategory1, '')) FILTER (NOT old)) THEN 'StratificationCategory1' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || StratificationCategory2, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || StratificationCategory2, '')) FILTER (NOT old)) THEN 'StratificationCategory2' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || Topic, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || Topic, '')) FILTER (NOT old)) THEN 'Topic' END,
        CASE WHEN list_sort(array_agg(DISTINCT coalesce('=' || TopicID, '')) FILTER (old)) IS DISTINCT FROM list_sort(array_agg(DISTINCT coalesce('=' || TopicID, '')) FILTER (NOT old)) THEN 'TopicID' END
        ], lambda c: c IS NOT NULL) AS ChangedColumns
    FROM sides GROUP BY ALL
)
SELECT YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationCategoryID1, StratificationID1,
       CASE WHEN BaseRows = 0 THEN 'added' WHEN RevisedRows = 0 THEN 'removed' ELSE 'changed' END AS Change,
       BaseRows, RevisedRows,
       CASE WHEN BaseRows > 0 AND RevisedRows > 0 THEN ChangedColumns END AS ChangedColumns,
       OldValues, NewValue
FROM compared
WHERE BaseRows <> RevisedRows OR len(ChangedColumns) > 0
