-- Count, mean, sample deviation, min and max of each deal amount over its non-null values.
SELECT 'tcv' AS "column", CAST(count(tcv) AS BIGINT) AS count, avg(tcv) AS mean, stddev_samp(tcv) AS stdev, min(tcv) AS min, max(tcv) AS max FROM opportunities
UNION ALL
SELECT 'tem', CAST(count(tem) AS BIGINT), avg(tem), stddev_samp(tem), min(tem), max(tem) FROM opportunities
UNION ALL
SELECT 'ffyr', CAST(count(ffyr) AS BIGINT), avg(ffyr), stddev_samp(ffyr), min(ffyr), max(ffyr) FROM opportunities
UNION ALL
SELECT 'ffem', CAST(count(ffem) AS BIGINT), avg(ffem), stddev_samp(ffem), min(ffem), max(ffem) FROM opportunities
