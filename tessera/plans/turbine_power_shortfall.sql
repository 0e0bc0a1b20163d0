-- Mean power of healthy lines per turbine against the fleet's mean power in the same 0.5 m/s wind bins.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) substr(source_file, 3, 6) AS wtur_id,
           floor(wnac_wspd_instmag_f / 0.5) AS bin, wtur_pwrat_instmag_f AS power
    FROM turbine_samples
    WHERE source_file LIKE '%.txt' AND wtur_flt_main = 0
      AND wnac_wspd_instmag_f IS NOT NULL AND NOT isnan(wnac_wspd_instmag_f)
      AND wtur_pwrat_instmag_f IS NOT NULL AND NOT isnan(wtur_pwrat_instmag_f)
), expected AS (
    SELECT *, avg(power) OVER (PARTITION BY bin) AS curve FROM lines
)
SELECT wtur_id, count(*) AS samples, avg(power) AS mean_power, avg(curve) AS expected_power,
       avg(curve) - avg(power) AS shortfall
FROM expected GROUP BY wtur_id
