-- Elementary symmetric polynomials of (tcv, tem, ffyr, ffem) per deal.
SELECT opp_id,
       tcv + tem + ffyr + ffem AS d1,
       tcv * tem + tcv * ffyr + tcv * ffem + tem * ffyr + tem * ffem + ffyr * ffem AS d2,
       tcv * tem * ffyr + tcv * tem * ffem + tcv * ffyr * ffem + tem * ffyr * ffem AS d3,
       tcv * tem * ffyr * ffem AS d4
FROM opportunities
