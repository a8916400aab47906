-- topic_question_profile: Volume, spellings and coverage per topic and question code.
WITH o AS (
    SELECT *, CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS v
    FROM indicator_obs
)
SELECT Topic, QuestionID, count(*) AS Rows, count(v) AS ValueRows,
       count(DISTINCT Question) AS QuestionTexts,
       list_sort(list(DISTINCT DataValueTypeID) FILTER (WHERE DataValueTypeID IS NOT NULL)) AS ValueTypes,
       min(YearStart) AS MinYear, max(YearStart) AS MaxYear,
       count(DISTINCT LocationID) AS Locations
FROM o
GROUP BY Topic, QuestionID
