-- dim_location: Best record per location id.
WITH obs AS (
    SELECT YearStart, LocationID, LocationAbbr, LocationDesc, Topic, Question,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS DataValue,
           StratificationCategory1, Stratification1
    FROM indicator_obs
),
ranked AS (
    SELECT LocationID, LocationDesc, LocationAbbr,
           row_number() OVER (
               PARTITION BY LocationID
               ORDER BY (LocationDesc IS NULL), (LocationAbbr IS NULL),
                        coalesce(length(LocationDesc), 0) DESC, LocationDesc, LocationAbbr
           ) AS rn
    FROM obs
    WHERE LocationID IS NOT NULL
)
SELECT CAST(LocationID AS VARCHAR) AS LocationID,
       coalesce(LocationDesc, CAST(LocationID AS VARCHAR)) AS LocationDesc,
       LocationAbbr AS StateAbbr
FROM ranked
WHERE rn = 1
