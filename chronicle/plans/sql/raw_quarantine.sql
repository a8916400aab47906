-- raw_quarantine: Rows breaking a validation rule, with every reason.
WITH tagged AS (
    SELECT YearStart, LocationID, LocationAbbr, Topic, QuestionID, DataValueTypeID, StratificationID1, DataValue,
           list_filter([
             CASE WHEN YearStart IS NULL THEN 'year_missing' END,
             CASE WHEN YearEnd < YearStart THEN 'year_order' END,
             CASE WHEN LocationID IS NULL THEN 'location_missing' END,
             CASE WHEN LocationAbbr IS NULL THEN 'state_missing' END,
             CASE WHEN Topic IS NULL THEN 'topic_missing' END,
             CASE WHEN DataValue IS NOT NULL AND NOT regexp_full_match(DataValue, '\s*') AND NOT regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN 'value_unparseable' END,
             CASE WHEN LowConfidenceLimit > HighConfidenceLimit THEN 'limits_inverted' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM indicator_obs
)
SELECT * FROM tagged WHERE len(reasons) > 0
