-- raw_ingest: Nine analysis columns with the measure parsed.
SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
       CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
       StratificationCategory1, Stratification1
FROM indicator_obs
