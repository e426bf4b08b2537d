-- Rows the incremental run adds to and removes from the daily report.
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
),
old AS (WITH active AS (
    SELECT DISTINCT mndp_comp_code, mndp_code, mndp_dept_code, mndp_start_date, mndp_close_date
    FROM mmat_mndp
    WHERE mndp_start_date <= TIMESTAMP '2024-07-01 12:00:00'
      AND (mndp_close_date IS NULL OR mndp_close_date >= TIMESTAMP '2024-07-01 12:00:00')
)
SELECT DISTINCT
    w.mncw_comp_code AS COMPANY_CODE,
    a.mndp_dept_code AS DEPARTMENT,
    w.mncw_done_on AS DONE_DATE,
    w.mncw_group AS "GROUP",
    CASE WHEN w.mncw_status = 'SNC' THEN 'RECHECK OK DETAIL REPORT'
         ELSE 'RECHECK NOT OK DETAIL REPORT' END AS REPORT_TYPE,
    w.mncw_work_order_no AS WORK_ORDER_NO,
    substr(w.mncw_mneq_code, 1, 3) AS SHOP,
    w.mncw_mneq_code AS EQUIPMENT_CODE,
    replace(replace(e.mneq_desc, chr(10), ' '), chr(9), ' ') AS EQUIPMENT_NAME,
    w.mncw_mnec_chkpoint_code AS ELEMENT_CODE,
    replace(replace(c.mnec_chkpoint_desc, chr(10), ' '), chr(9), ' ') AS ELEMENT_NAME,
    w.mncw_chk1_freq1 AS PRE_MOTOR_JT_1,
    w.mncw_chk1_freq2 AS PRE_DRIVEN_EQUIPMENT_JT_2,
    w.mncw_chk1_freq3 AS PRE_JT_3,
    w.mncw_chk1_freq4 AS PRE_JT_4,
    w.mncw_chk1_freq5 AS PRE_JT_5,
    w.mncw_chk1_freq6 AS PRE_JT_6,
    w.mncw_hth_chk1 AS PRE_HEALTH_CONDITION,
    w.mncw_start_time AS PRE_CHECKING_DATE,
    w.mncw_chk2_freq1 AS POST_MOTOR_JT_1,
    w.mncw_chk2_freq2 AS POST_DRIVEN_EQUIPMENT_JT_2,
    w.mncw_chk2_freq3 AS POST_JT_3,
    w.mncw_chk2_freq4 AS POST_JT_4,
    w.mncw_chk2_freq5 AS POST_JT_5,
    w.mncw_chk2_freq6 AS POST_JT_6,
    w.mncw_hth_chk2 AS POST_HEALTH_CONDITION,
    w.mncw_close_date AS POST_CHECKING_DATE,
    w.mncw_work_done_details AS WORK_DONE_DETAIL,
    w.mncw_end_time AS ACTION_TAKEN_DATE,
    w.mncw_man_hours AS MAN_HOURS,
    w.mncw_remarks AS REMARKS
FROM mmat_mncw w
JOIN active a
  ON a.mndp_comp_code = w.mncw_comp_code AND a.mndp_code = substr(w.mncw_mneq_code, 1, 3)
LEFT JOIN mmat_mneq e
  ON e.mneq_comp_code = w.mncw_comp_code AND e.mneq_code = w.mncw_mneq_code
LEFT JOIN mmat_mnec c
  ON c.mnec_comp_code = w.mncw_comp_code AND c.mnec_mneq_code = w.mncw_mneq_code
 AND c.mnec_chkpoint_code = w.mncw_mnec_chkpoint_code
WHERE w.mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')),
new AS (WITH active AS (
    SELECT DISTINCT mndp_comp_code, mndp_code, mndp_dept_code, mndp_start_date, mndp_close_date
    FROM mmat_mndp
    WHERE mndp_start_date <= TIMESTAMP '2024-07-01 12:00:00'
      AND (mndp_close_date IS NULL OR mndp_close_date >= TIMESTAMP '2024-07-01 12:00:00')
)
SELECT DISTINCT
    w.mncw_comp_code AS COMPANY_CODE,
    a.mndp_dept_code AS DEPARTMENT,
    w.mncw_done_on AS DONE_DATE,
    w.mncw_group AS "GROUP",
    CASE WHEN w.mncw_status = 'SNC' THEN 'RECHECK OK DETAIL REPORT'
         ELSE 'RECHECK NOT OK DETAIL REPORT' END AS REPORT_TYPE,
    w.mncw_work_order_no AS WORK_ORDER_NO,
    substr(w.mncw_mneq_code, 1, 3) AS SHOP,
    w.mncw_mneq_code AS EQUIPMENT_CODE,
    replace(replace(e.mneq_desc, chr(10), ' '), chr(9), ' ') AS EQUIPMENT_NAME,
    w.mncw_mnec_chkpoint_code AS ELEMENT_CODE,
    replace(replace(c.mnec_chkpoint_desc, chr(10), ' '), chr(9), ' ') AS ELEMENT_NAME,
    w.mncw_chk1_freq1 AS PRE_MOTOR_JT_1,
    w.mncw_chk1_freq2 AS PRE_DRIVEN_EQUIPMENT_JT_2,
    w.mncw_chk1_freq3 AS PRE_JT_3,
    w.mncw_chk1_freq4 AS PRE_JT_4,
    w.mncw_chk1_freq5 AS PRE_JT_5,
    w.mncw_chk1_freq6 AS PRE_JT_6,
    w.mncw_hth_chk1 AS PRE_HEALTH_CONDITION,
    w.mncw_start_time AS PRE_CHECKING_DATE,
    w.mncw_chk2_freq1 AS POST_MOTOR_JT_1,
    w.mncw_chk2_freq2 AS POST_DRIVEN_EQUIPMENT_JT_2,
    w.mncw_chk2_freq3 AS POST_JT_3,
    w.mncw_chk2_freq4 AS POST_JT_4,
    w.mncw_chk2_freq5 AS POST_JT_5,
    w.mncw_chk2_freq6 AS POST_JT_6,
    w.mncw_hth_chk2 AS POST_HEALTH_CONDITION,
    w.mncw_close_date AS POST_CHECKING_DATE,
    w.mncw_work_done_details AS WORK_DONE_DETAIL,
    w.mncw_end_time AS ACTION_TAKEN_DATE,
    w.mncw_man_hours AS MAN_HOURS,
    w.mncw_remarks AS REMARKS
FROM merged w
JOIN active a
  ON a.mndp_comp_code = w.mncw_comp_code AND a.mndp_code = substr(w.mncw_mneq_code, 1, 3)
LEFT JOIN mmat_mneq e
  ON e.mneq_comp_code = w.mncw_comp_code AND e.mneq_code = w.mncw_mneq_code
LEFT JOIN mmat_mnec c
  ON c.mnec_comp_code = w.mncw_comp_code AND c.mnec_mneq_code = w.mncw_mneq_code
 AND c.mnec_chkpoint_code = w.mncw_mnec_chkpoint_code
WHERE w.mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC'))
SELECT 'added' AS change, * FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
