-- Verdict pairs (first check, recheck) per company over distinct reported rows.
SELECT mncw_comp_code AS company_code, mncw_hth_chk1 AS pre_health, mncw_hth_chk2 AS post_health,
       count(*) AS work_orders
FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC'))
GROUP BY ALL
