-- Distinct recheck dates and mean gap in days per checkpoint.
SELECT company_code, equipment_code, element_code, rechecks,
       CASE WHEN rechecks > 1 THEN epoch(last - first) / 86400.0 / (rechecks - 1) END AS mean_days_between
FROM (SELECT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
             mncw_mnec_chkpoint_code AS element_code,
             count(DISTINCT mncw_close_date) AS rechecks,
             min(mncw_close_date) AS first, max(mncw_close_date) AS last
      FROM mmat_mncw
      WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
        AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL
        AND mncw_close_date IS NOT NULL
      GROUP BY ALL)
