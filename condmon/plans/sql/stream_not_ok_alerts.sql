-- One alert per distinct change recording a not-OK recheck.
SELECT DISTINCT ON (chg_seq) chg_seq, chg_at, mncw_comp_code AS company_code,
       mncw_work_order_no AS work_order_no, mncw_mneq_code AS equipment_code,
       mncw_mnec_chkpoint_code AS element_code, mncw_hth_chk2 AS post_health,
       greatest(CASE WHEN mncw_chk2_freq1 >= 0 THEN mncw_chk2_freq1 END, CASE WHEN mncw_chk2_freq2 >= 0 THEN mncw_chk2_freq2 END,
                CASE WHEN mncw_chk2_freq3 >= 0 THEN mncw_chk2_freq3 END, CASE WHEN mncw_chk2_freq4 >= 0 THEN mncw_chk2_freq4 END,
                CASE WHEN mncw_chk2_freq5 >= 0 THEN mncw_chk2_freq5 END, CASE WHEN mncw_chk2_freq6 >= 0 THEN mncw_chk2_freq6 END) AS post_max
FROM mncw_increment WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC')
