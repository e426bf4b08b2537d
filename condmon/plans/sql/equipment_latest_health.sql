-- Latest recheck per checkpoint: greatest close date, then work order number, then status.
SELECT company_code, equipment_code, element_code, close_date AS last_recheck, work_order_no,
       status, post_health, post_max
FROM (
    SELECT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
           mncw_mnec_chkpoint_code AS element_code, mncw_close_date AS close_date,
           mncw_work_order_no AS work_order_no, mncw_status AS status,
           mncw_hth_chk2 AS post_health, greatest(CASE WHEN mncw_chk2_freq1 >= 0 THEN mncw_chk2_freq1 END, CASE WHEN mncw_chk2_freq2 >= 0 THEN mncw_chk2_freq2 END, CASE WHEN mncw_chk2_freq3 >= 0 THEN mncw_chk2_freq3 END, CASE WHEN mncw_chk2_freq4 >= 0 THEN mncw_chk2_freq4 END, CASE WHEN mncw_chk2_freq5 >= 0 THEN mncw_chk2_freq5 END, CASE WHEN mncw_chk2_freq6 >= 0 THEN mncw_chk2_freq6 END) AS post_max,
           row_number() OVER (PARTITION BY mncw_comp_code, mncw_mneq_code, mncw_mnec_chkpoint_code
                              ORDER BY mncw_close_date DESC, mncw_work_order_no DESC NULLS LAST,
                                       mncw_status DESC NULLS LAST, mncw_hth_chk2 DESC NULLS LAST,
                                       greatest(CASE WHEN mncw_chk2_freq1 >= 0 THEN mncw_chk2_freq1 END, CASE WHEN mncw_chk2_freq2 >= 0 THEN mncw_chk2_freq2 END, CASE WHEN mncw_chk2_freq3 >= 0 THEN mncw_chk2_freq3 END, CASE WHEN mncw_chk2_freq4 >= 0 THEN mncw_chk2_freq4 END, CASE WHEN mncw_chk2_freq5 >= 0 THEN mncw_chk2_freq5 END, CASE WHEN mncw_chk2_freq6 >= 0 THEN mncw_chk2_freq6 END) DESC NULLS LAST) AS rn
    FROM mmat_mncw
    WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
      AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL
      AND mncw_close_date IS NOT NULL
) WHERE rn = 1
