-- Per sample file: anomalies of frame mean wind speed against one fleet-wide
-- least-squares line on frame mean rotor speed, with one global residual deviation.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) *
    FROM turbine_samples
    WHERE source_file LIKE '%.txt'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS rn
    FROM lines
), frames AS (
    SELECT source_file, rn // 64 AS frame_id,
           CASE WHEN count(wnac_wspd_instmag_f) = count(*) THEN avg(wnac_wspd_instmag_f) END AS y,
           CASE WHEN count(wrot_rotspd_instmag_1_i) = count(*) THEN avg(wrot_rotspd_instmag_1_i) END AS x,
           arg_min(wman_tm, rn) AS wman_tm,
           max(wtur_flt_main) AS wtur_flt_main
    FROM numbered
    GROUP BY 1, 2
    HAVING count(*) = 64
), xy AS (
    SELECT * FROM frames WHERE x IS NOT NULL AND y IS NOT NULL
), fit AS (
    SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM xy
), scored AS (
    SELECT xy.*, y - a - b * x AS resid FROM xy, fit
), spread AS (
    SELECT stddev_pop(resid) AS sigma FROM scored
)
SELECT source_file AS file,
       substr(source_file, 3, 6) AS wtur_id,
       arg_min(wman_tm, frame_id) AS timestamp,
       CAST(sum(CASE WHEN abs(resid) > 2 * sigma THEN 1 ELSE 0 END) AS BIGINT) AS anomaly_count,
       CAST(count(*) AS BIGINT) AS count,
       sum(CASE WHEN abs(resid) > 2 * sigma THEN 1 ELSE 0 END) / count(*) AS anomaly_rate,
       avg(resid * resid) AS mse,
       any_value(sigma) AS std,
       max(wtur_flt_main) AS wtur_flt_main
FROM scored, spread
GROUP BY source_file
