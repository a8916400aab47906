-- catalog_reference_check: Observation rows disagreeing with the indicator catalog.
WITH j AS (
    SELECT o.QuestionID, o.Topic, o.Question, o.DataValueTypeID,
           c.QuestionID AS known, c.Topic AS ref_topic, c.Question AS ref_question, c.DataValueTypeIDs AS ref_types
    FROM indicator_obs o
    LEFT JOIN indicator_catalog c ON o.QuestionID = c.QuestionID
),
issues AS (
    SELECT QuestionID, 'unknown_question' AS Issue FROM j WHERE known IS NULL
    UNION ALL
    SELECT QuestionID, 'topic_mismatch' FROM j WHERE known IS NOT NULL AND (Topic IS NULL OR Topic <> ref_topic)
    UNION ALL
    SELECT QuestionID, 'question_mismatch' FROM j WHERE known IS NOT NULL AND (Question IS NULL OR Question <> ref_question)
    UNION ALL
    SELECT QuestionID, 'value_type_unlisted' FROM j
    WHERE known IS NOT NULL AND (DataValueTypeID IS NULL OR NOT list_contains(ref_types, DataValueTypeID))
)
SELECT QuestionID, Issue, count(*) AS Rows FROM issues GROUP BY ALL
