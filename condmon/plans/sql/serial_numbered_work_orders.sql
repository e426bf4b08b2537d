-- All work orders numbered 1..N by done date, work order number, then every column.
SELECT row_number() OVER (ORDER BY mncw_done_on NULLS FIRST, mncw_work_order_no NULLS FIRST, mncw_comp_code NULLS FIRST, mncw_work_order_no NULLS FIRST, mncw_mneq_code NULLS FIRST, mncw_mnec_chkpoint_code NULLS FIRST, mncw_mnef_mncm_code NULLS FIRST, mncw_status NULLS FIRST, mncw_group NULLS FIRST, mncw_done_on NULLS FIRST, mncw_start_time NULLS FIRST, mncw_end_time NULLS FIRST, mncw_close_date NULLS FIRST, mncw_hth_chk1 NULLS FIRST, mncw_hth_chk2 NULLS FIRST, mncw_chk1_freq1 NULLS FIRST, mncw_chk1_freq2 NULLS FIRST, mncw_chk1_freq3 NULLS FIRST, mncw_chk1_freq4 NULLS FIRST, mncw_chk1_freq5 NULLS FIRST, mncw_chk1_freq6 NULLS FIRST, mncw_chk2_freq1 NULLS FIRST, mncw_chk2_freq2 NULLS FIRST, mncw_chk2_freq3 NULLS FIRST, mncw_chk2_freq4 NULLS FIRST, mncw_chk2_freq5 NULLS FIRST, mncw_chk2_freq6 NULLS FIRST, mncw_man_hours NULLS FIRST, mncw_analysis NULLS FIRST, mncw_countermeasure1 NULLS FIRST, mncw_work_done_details NULLS FIRST, mncw_remarks NULLS FIRST) AS SNO,
       mncw_comp_code, mncw_work_order_no, mncw_done_on, mncw_status
FROM mmat_mncw
