-- Pearson correlation of every ordered pair of deal amounts, over pairwise-complete rows
-- ("complete") and over all rows, null when either column has a missing value ("everything").
WITH long AS (
    SELECT o.opp_id AS rid, n.name, n.v
    FROM opportunities o,
         LATERAL (VALUES ('tcv', o.tcv), ('tem', o.tem), ('ffyr', o.ffyr), ('ffem', o.ffem)) AS n(name, v)
), pairs AS (
    SELECT a.name AS x, b.name AS y, a.v AS xv, b.v AS yv
    FROM long a JOIN long b ON a.rid = b.rid
), stats AS (
    SELECT x, y,
           count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS n,
           count(*) FILTER (WHERE xv IS NULL OR yv IS NULL) AS n_missing,
           corr(yv, xv) AS r,
           var_pop(xv) FILTER (WHERE yv IS NOT NULL) AS vx,
           var_pop(yv) FILTER (WHERE xv IS NOT NULL) AS vy
    FROM pairs
    GROUP BY x, y
), defined AS (
    SELECT x, y, n_missing,
           CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (CASE WHEN x = y THEN 1.0 ELSE r END) END AS r
    FROM stats
)
SELECT 'complete' AS mode, x, y, CAST(r AS DOUBLE) AS r FROM defined
UNION ALL
SELECT 'everything', x, y, CAST(CASE WHEN n_missing = 0 THEN r END AS DOUBLE) FROM defined
