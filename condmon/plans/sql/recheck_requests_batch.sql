-- Every submitted request's OK recheck report, numbered 1..N per request.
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
), req AS (
    SELECT *, CAST(CAST(req_run_at AS DATE) AS TIMESTAMP) AS run_day FROM recheck_requests
), rows AS (
    SELECT r.req_id, w.mncw_done_on AS done_on,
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
    FROM req r
    JOIN mmat_mncw w
      ON w.mncw_comp_code = r.req_comp_code
     AND w.mncw_done_on >= r.req_from_date AND w.mncw_done_on <= r.req_to_date
    LEFT JOIN eq ON eq.mneq_comp_code = w.mncw_comp_code AND eq.mneq_code = w.mncw_mneq_code
    LEFT JOIN cp ON cp.mnec_comp_code = w.mncw_comp_code AND cp.mnec_mneq_code = w.mncw_mneq_code
                AND cp.mnec_chkpoint_code = w.mncw_mnec_chkpoint_code
    WHERE w.mncw_status = 'SNC'
      AND CASE WHEN r.req_group = 'ALL' THEN w.mncw_group IS NOT NULL ELSE w.mncw_group LIKE r.req_group END
      AND CASE WHEN r.req_technique = 'ALL' THEN CASE WHEN length(w.mncw_mnef_mncm_code) >= 5 THEN substr(w.mncw_mnef_mncm_code, 5, 1) END IS NOT NULL ELSE CASE WHEN length(w.mncw_mnef_mncm_code) >= 5 THEN substr(w.mncw_mnef_mncm_code, 5, 1) END LIKE r.req_technique END
      AND EXISTS (
          SELECT 1 FROM mmat_mndp d
          WHERE d.mndp_comp_code = r.req_comp_code
            AND d.mndp_code = substr(w.mncw_mneq_code, 1, 3)
            AND CASE WHEN r.req_department = 'ALL' THEN d.mndp_dept_code IS NOT NULL ELSE d.mndp_dept_code LIKE r.req_department END
            AND CASE WHEN r.req_section = 'ALL' THEN d.mndp_code IS NOT NULL ELSE d.mndp_code LIKE r.req_section END
            AND d.mndp_start_date <= r.run_day
            AND r.run_day <= coalesce(d.mndp_close_date, r.run_day + INTERVAL 1 DAY))
)
SELECT req_id, row_number() OVER (PARTITION BY req_id ORDER BY done_on NULLS FIRST, WORK_ORDER_NO NULLS FIRST, SHOP NULLS FIRST, EQUIPMENT_CODE NULLS FIRST, EQUIPMENT_NAME NULLS FIRST, ELEMENT_CODE NULLS FIRST, ELEMENT_NAME NULLS FIRST, PRE_MOTOR_JT_1 NULLS FIRST, PRE_DRIVEN_EQUIPMENT_JT_2 NULLS FIRST, PRE_JT_3 NULLS FIRST, PRE_JT_4 NULLS FIRST, PRE_JT_5 NULLS FIRST, PRE_JT_6 NULLS FIRST, PRE_HEALTH_CONDITION NULLS FIRST, PRE_CHECKING_DATE NULLS FIRST, POST_MOTOR_JT_1 NULLS FIRST, POST_DRIVEN_EQUIPMENT_JT_2 NULLS FIRST, POST_JT_3 NULLS FIRST, POST_JT_4 NULLS FIRST, POST_JT_5 NULLS FIRST, POST_JT_6 NULLS FIRST, POST_HEALTH_CONDITION NULLS FIRST, POST_CHECKING_DATE NULLS FIRST, WORK_DONE_DETAIL NULLS FIRST, ACTION_TAKEN_DATE NULLS FIRST, MAN_HOURS NULLS FIRST, REMARKS NULLS FIRST) AS SNO, WORK_ORDER_NO, SHOP, EQUIPMENT_CODE, EQUIPMENT_NAME, ELEMENT_CODE, ELEMENT_NAME, PRE_MOTOR_JT_1, PRE_DRIVEN_EQUIPMENT_JT_2, PRE_JT_3, PRE_JT_4, PRE_JT_5, PRE_JT_6, PRE_HEALTH_CONDITION, PRE_CHECKING_DATE, POST_MOTOR_JT_1, POST_DRIVEN_EQUIPMENT_JT_2, POST_JT_3, POST_JT_4, POST_JT_5, POST_JT_6, POST_HEALTH_CONDITION, POST_CHECKING_DATE, WORK_DONE_DETAIL, ACTION_TAKEN_DATE, MAN_HOURS, REMARKS
FROM rows
