-- confidence_interval_check: Confidence-limit checks per topic and value type.
WITH o AS (
    SELECT Topic, DataValueTypeID, LowConfidenceLimit AS lo, HighConfidenceLimit AS hi,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS v
    FROM indicator_obs
)
SELECT Topic, DataValueTypeID,
       count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS WithLimits,
       count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo > hi) AS Inverted,
       count(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND v IS NOT NULL
                          AND (v < least(lo, hi) OR v > greatest(lo, hi))) AS Outside,
       avg(abs(hi - lo)) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL) AS MeanWidth
FROM o
GROUP BY Topic, DataValueTypeID
