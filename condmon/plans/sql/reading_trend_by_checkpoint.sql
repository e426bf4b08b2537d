-- Least-squares slope of first-check peak reading per year (365.25 days) per checkpoint.
SELECT company_code, equipment_code, element_code, count(*) AS points,
       regr_slope(pre_max::DOUBLE, epoch(done_on - TIMESTAMP '2000-01-01') / (365.25 * 86400)) AS slope_per_year
FROM (SELECT DISTINCT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
             mncw_mnec_chkpoint_code AS element_code, mncw_work_order_no AS work_order_no,
             mncw_done_on AS done_on, greatest(CASE WHEN mncw_chk1_freq1 >= 0 THEN mncw_chk1_freq1 END, CASE WHEN mncw_chk1_freq2 >= 0 THEN mncw_chk1_freq2 END, CASE WHEN mncw_chk1_freq3 >= 0 THEN mncw_chk1_freq3 END, CASE WHEN mncw_chk1_freq4 >= 0 THEN mncw_chk1_freq4 END, CASE WHEN mncw_chk1_freq5 >= 0 THEN mncw_chk1_freq5 END, CASE WHEN mncw_chk1_freq6 >= 0 THEN mncw_chk1_freq6 END) AS pre_max
      FROM mmat_mncw)
WHERE company_code IS NOT NULL AND equipment_code IS NOT NULL AND element_code IS NOT NULL
  AND work_order_no IS NOT NULL AND done_on IS NOT NULL AND pre_max IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3 AND count(DISTINCT done_on) >= 2
