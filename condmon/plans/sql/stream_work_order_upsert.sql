-- Stored work orders once every change has streamed in: the batch merge of all changes.
WITH batch AS (
    SELECT mncw_comp_code, mncw_work_order_no, mncw_mneq_code, mncw_mnec_chkpoint_code, mncw_mnef_mncm_code, mncw_status, mncw_group, mncw_done_on, mncw_start_time, mncw_end_time, mncw_close_date, mncw_hth_chk1, mncw_hth_chk2, mncw_chk1_freq1, mncw_chk1_freq2, mncw_chk1_freq3, mncw_chk1_freq4, mncw_chk1_freq5, mncw_chk1_freq6, mncw_chk2_freq1, mncw_chk2_freq2, mncw_chk2_freq3, mncw_chk2_freq4, mncw_chk2_freq5, mncw_chk2_freq6, mncw_man_hours, mncw_analysis, mncw_countermeasure1, mncw_work_done_details, mncw_remarks FROM (
        SELECT *, row_number() OVER (PARTITION BY mncw_comp_code, mncw_work_order_no ORDER BY chg_seq DESC) AS rn
        FROM mncw_increment
    ) WHERE rn = 1
), merged AS (
    SELECT s.* FROM mmat_mncw s
    WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.mncw_comp_code = s.mncw_comp_code
                                            AND b.mncw_work_order_no = s.mncw_work_order_no)
    UNION ALL
    SELECT b.* FROM mmat_mncw s JOIN batch b
      ON b.mncw_comp_code = s.mncw_comp_code AND b.mncw_work_order_no = s.mncw_work_order_no
    UNION ALL
    SELECT b.* FROM batch b
    WHERE NOT EXISTS (SELECT 1 FROM mmat_mncw s WHERE s.mncw_comp_code = b.mncw_comp_code
                                                AND s.mncw_work_order_no = b.mncw_work_order_no)
)
SELECT * FROM merged
