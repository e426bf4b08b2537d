-- OK rechecks of K10 done in 2023 with group MECH%, department D1, section P%, technique V; run day 2024-07-01.
WITH eq AS (
    SELECT mneq_comp_code, mneq_code,
           CASE WHEN count(*) = 1 AND strlen(max(mneq_desc)) <= 100
                THEN replace(replace(max(mneq_desc), chr(10), ' '), chr(9), ' ') END AS name
    FROM mmat_mneq GROUP BY mneq_comp_code, mneq_code
), cp AS (
    SELECT mnec_comp_code, mnec_mneq_code, mnec_chkpoint_code,
           CASE WHEN count(*) = 1 AND strlen(max(mnec_chkpoint_desc)) <= 100
                THEN replace(replace(max(mnec_chkpoint_desc), chr(10), ' '), chr(9), ' ') END AS name
    FROM mmat_mnec GROUP BY mnec_comp_code, mnec_mneq_code, mnec_chkpoint_code
), rows AS (
    SELECT w.mncw_done_on AS done_on,
        w.mncw_work_order_no AS WORK_ORDER_NO,
        substr(w.mncw_mneq_code, 1, 3) AS SHOP,
        w.mncw_mneq_code AS EQUIPMENT_CODE,
        eq.name AS EQUIPMENT_NAME,
        w.mncw_mnec_chkpoint_code AS ELEMENT_CODE,
        cp.name AS ELEMENT_NAME,
        w.mncw_chk1_freq1 AS PRE_MOTOR_JT_1, w.mncw_chk1_freq2 AS PRE_DRIVEN_EQUIPMENT_JT_2,
        w.mncw_chk1_freq3 AS PRE_JT_3, w.mncw_chk1_freq4 AS PRE_JT_4,
        w.mncw_chk1_freq5 AS PRE_JT_5, w.mncw_chk1_freq6 AS PRE_JT_6,
        w.mncw_hth_chk1 AS PRE_HEALTH_CONDITION,
        upper(strftime(w.mncw_start_time, '%d-%b-%Y')) AS PRE_CHECKING_DATE,
        w.mncw_chk2_freq1 AS POST_MOTOR_JT_1, w.mncw_chk2_freq2 AS POST_DRIVEN_EQUIPMENT_JT_2,
        w.mncw_chk2_freq3 AS POST_JT_3, w.mncw_chk2_freq4 AS POST_JT_4,
        w.mncw_chk2_freq5 AS POST_JT_5, w.mncw_chk2_freq6 AS POST_JT_6,
        w.mncw_hth_chk2 AS POST_HEALTH_CONDITION,
        upper(strftime(w.mncw_close_date, '%d-%b-%Y')) AS POST_CHECKING_DATE,
        w.mncw_work_done_details AS WORK_DONE_DETAIL,
        w.mncw_end_time AS ACTION_TAKEN_DATE,
        w.mncw_man_hours AS MAN_HOURS,
        w.mncw_remarks AS REMARKS
    FROM mmat_mncw w
    LEFT JOIN eq ON eq.mneq_comp_code = 'K10' AND eq.mneq_code = w.mncw_mneq_code
    LEFT JOIN cp ON cp.mnec_comp_code = 'K10' AND cp.mnec_mneq_code = w.mncw_mneq_code
                AND cp.mnec_chkpoint_code = w.mncw_mnec_chkpoint_code
    WHERE w.mncw_status = 'SNC'
      AND w.mncw_comp_code = 'K10'
      AND w.mncw_done_on BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND w.mncw_group LIKE 'MECH%'
      AND length(w.mncw_mnef_mncm_code) >= 5 AND substr(w.mncw_mnef_mncm_code, 5, 1) LIKE 'V'
      AND EXISTS (
          SELECT 1 FROM mmat_mndp d
          WHERE d.mndp_comp_code = 'K10'
            AND d.mndp_code = substr(w.mncw_mneq_code, 1, 3)
            AND d.mndp_dept_code LIKE 'D1'
            AND d.mndp_code LIKE 'P%'
            AND d.mndp_start_date <= TIMESTAMP '2024-07-01 00:00:00'
            AND TIMESTAMP '2024-07-01 00:00:00' <= coalesce(d.mndp_close_date, TIMESTAMP '2024-07-02 00:00:00'))
)
SELECT row_number() OVER (ORDER BY done_on NULLS FIRST, WORK_ORDER_NO NULLS FIRST, SHOP NULLS FIRST, EQUIPMENT_CODE NULLS FIRST, EQUIPMENT_NAME NULLS FIRST, ELEMENT_CODE NULLS FIRST, ELEMENT_NAME NULLS FIRST, PRE_MOTOR_JT_1 NULLS FIRST, PRE_DRIVEN_EQUIPMENT_JT_2 NULLS FIRST, PRE_JT_3 NULLS FIRST, PRE_JT_4 NULLS FIRST, PRE_JT_5 NULLS FIRST, PRE_JT_6 NULLS FIRST, PRE_HEALTH_CONDITION NULLS FIRST, PRE_CHECKING_DATE NULLS FIRST, POST_MOTOR_JT_1 NULLS FIRST, POST_DRIVEN_EQUIPMENT_JT_2 NULLS FIRST, POST_JT_3 NULLS FIRST, POST_JT_4 NULLS FIRST, POST_JT_5 NULLS FIRST, POST_JT_6 NULLS FIRST, POST_HEALTH_CONDITION NULLS FIRST, POST_CHECKING_DATE NULLS FIRST, WORK_DONE_DETAIL NULLS FIRST, ACTION_TAKEN_DATE NULLS FIRST, MAN_HOURS NULLS FIRST, REMARKS NULLS FIRST) AS SNO, WORK_ORDER_NO, SHOP, EQUIPMENT_CODE, EQUIPMENT_NAME, ELEMENT_CODE, ELEMENT_NAME, PRE_MOTOR_JT_1, PRE_DRIVEN_EQUIPMENT_JT_2, PRE_JT_3, PRE_JT_4, PRE_JT_5, PRE_JT_6, PRE_HEALTH_CONDITION, PRE_CHECKING_DATE, POST_MOTOR_JT_1, POST_DRIVEN_EQUIPMENT_JT_2, POST_JT_3, POST_JT_4, POST_JT_5, POST_JT_6, POST_HEALTH_CONDITION, POST_CHECKING_DATE, WORK_DONE_DETAIL, ACTION_TAKEN_DATE, MAN_HOURS, REMARKS
FROM rows
