-- Ordinary least-squares line of total contract value on tem over rows with both present.
SELECT CAST(regr_count(tcv, tem) AS BIGINT) AS n,
       CASE WHEN var_pop(tem) FILTER (WHERE tcv IS NOT NULL) > 0 THEN regr_intercept(tcv, tem) END AS intercept,
       CASE WHEN var_pop(tem) FILTER (WHERE tcv IS NOT NULL) > 0 THEN regr_slope(tcv, tem) END AS slope,
       CASE WHEN var_pop(tem) FILTER (WHERE tcv IS NOT NULL) > 0 THEN regr_r2(tcv, tem) END AS r_squared
FROM opportunities
