-- Total contract value in 20 right-closed equal-width bins between its minimum and maximum.
WITH r AS (SELECT min(tcv) AS lo, max(tcv) AS hi FROM opportunities)
SELECT opp_id, tcv,
       CAST(CASE WHEN tcv IS NULL THEN NULL
                 WHEN hi = lo THEN 1
                 ELSE least(greatest(ceil((tcv - lo) / ((hi - lo) / 20.0)), 1), 20) END AS INTEGER) AS bin
FROM opportunities, r
