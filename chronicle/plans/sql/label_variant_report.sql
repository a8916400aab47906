-- label_variant_report: Normalised labels with their raw spellings and row counts.
WITH pairs AS (
    SELECT StratificationCategory1 AS c, Stratification1 AS s, count(*) AS n
    FROM indicator_obs
    GROUP BY ALL
)
SELECT array_to_string(list_transform(string_split(trim(c), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS StratificationCategory, array_to_string(list_transform(string_split(trim(s), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS Stratification,
       count(*) AS RawVariants, CAST(sum(n) AS BIGINT) AS Rows
FROM pairs
GROUP BY ALL
