-- trend_turning_points: The best single bend of each state's trend for a topic, by least squares.
WITH o AS (
    SELECT Topic, LocationAbbr, YearStart AS x,
           CASE WHEN regexp_full_match(DataValue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(DataValue) AS DOUBLE) END AS v
    FROM indicator_obs
),
means AS (
    SELECT Topic, LocationAbbr, x, avg(v) AS y, count(*) OVER (PARTITION BY Topic, LocationAbbr) AS years
    FROM o
    WHERE Topic IS NOT NULL AND LocationAbbr IS NOT NULL AND x IS NOT NULL AND v IS NOT NULL
    GROUP BY Topic, LocationAbbr, x
),
bends AS (
    SELECT Topic, LocationAbbr, x AS bend FROM means WHERE years >= 7
    QUALIFY x > min(x) OVER (PARTITION BY Topic, LocationAbbr) AND x < max(x) OVER (PARTITION BY Topic, LocationAbbr)
),
-- Normal equations of y = a + b * (x - bend) left of the bend and a + c * (x - bend) right of it.
sums AS (
    SELECT Topic, LocationAbbr, bend, count(*) AS n, sum(l) AS sl, sum(r) AS sr, sum(l * l) AS sll, sum(r * r) AS srr,
           sum(y) AS sy, sum(l * y) AS sly, sum(r * y) AS sry, list(l) AS ls, list(r) AS rs, list(y) AS ys, var_pop(y) AS spread
    FROM (SELECT b.*, m.y, least(m.x - b.bend, 0)::DOUBLE AS l, greatest(m.x - b.bend, 0)::DOUBLE AS r FROM bends b JOIN means m USING (Topic, LocationAbbr))
    GROUP BY Topic, LocationAbbr, bend
),
lines AS (
    SELECT *, (sy - sl * sly / sll - sr * sry / srr) / (n - sl * sl / sll - sr * sr / srr) AS a FROM sums
),
slopes AS (
    SELECT *, (sly - a * sl) / sll AS b, (sry - a * sr) / srr AS c FROM lines
),
errors AS (
    SELECT *, list_sum([(ys[i] - a - b * ls[i] - c * rs[i]) ** 2 for i in range(1, n + 1)]) / n AS error FROM slopes
)
SELECT Topic, LocationAbbr, n AS Years, bend AS TurnYear, b AS SlopeBefore, c AS SlopeAfter
FROM errors
QUALIFY row_number() OVER (PARTITION BY Topic, LocationAbbr ORDER BY CASE WHEN spread > 1e-18 * (sy / n) ** 2 THEN round(error / spread, 9) ELSE 0 END, bend) = 1
