-- Work orders under business column names.
SELECT
    mncw_comp_code AS COMPANY_CODE, mncw_done_on AS MNCW_DONE_ON, mncw_group AS "GROUP",
    mncw_status AS MNCW_STATUS, substr(mncw_mneq_code, 1, 3) AS SHOP,
    mncw_mneq_code AS EQUIPMENT_CODE, mncw_hth_chk1 AS HEALTH_CONDITION1,
    mncw_hth_chk2 AS HEALTH_CONDITION2, mncw_mnec_chkpoint_code AS ELEMENT,
    mncw_chk1_freq1 AS MOTOR1, mncw_chk1_freq2 AS DRIVEN_EQUIPMENT1,
    mncw_chk1_freq3, mncw_chk1_freq4, mncw_chk1_freq5, mncw_chk1_freq6,
    mncw_chk2_freq1 AS MOTOR2, mncw_chk2_freq2 AS DRIVEN_EQUIPMENT2,
    mncw_chk2_freq3, mncw_chk2_freq4, mncw_chk2_freq5, mncw_chk2_freq6,
    replace(replace(mncw_analysis, chr(10), ' '), chr(9), ' ') AS ANALYSIS,
    replace(replace(mncw_countermeasure1, chr(10), ' '), chr(9), ' ') AS COUNTER_MEASURE,
    mncw_start_time AS CHECKING_DATE1, mncw_close_date AS CHECKING_DATE2,
    mncw_hth_chk2 AS PRESENT_STATUS, mncw_remarks AS REMARKS, mncw_end_time AS MNCW_END_TIME,
    mncw_man_hours AS HOURS, mncw_work_done_details AS WORKDONE,
    mncw_work_order_no AS MNCW_WORK_ORDER_NO, substr(mncw_mnef_mncm_code, 5, 1) AS MNCM_CODE
FROM mmat_mncw
