-- Partitioned report after upserting the report rows of the latest change per order, one per key.
WITH batch AS (
    SELECT mncw_comp_code, mncw_work_order_no, mncw_mneq_code, mncw_mnec_chkpoint_code, mncw_mnef_mncm_code, mncw_status, mncw_group, mncw_done_on, mncw_start_time, mncw_end_time, mncw_close_date, mncw_hth_chk1, mncw_hth_chk2, mncw_chk1_freq1, mncw_chk1_freq2, mncw_chk1_freq3, mncw_chk1_freq4, mncw_chk1_freq5, mncw_chk1_freq6, mncw_chk2_freq1, mncw_chk2_freq2, mncw_chk2_freq3, mncw_chk2_freq4, mncw_chk2_freq5, mncw_chk2_freq6, mncw_man_hours, mncw_analysis, mncw_countermeasure1, mncw_work_done_details, mncw_remarks FROM (
        SELECT *, row_number() OVER (PARTITION BY mncw_comp_code, mncw_work_order_no ORDER BY chg_seq DESC) AS rn
        FROM mncw_increment
    ) WHERE rn = 1
),
stored AS (SELECT *, strftime(DONE_DATE, '%Y') AS "YEAR", strftime(DONE_DATE, '%m') AS "MONTH" FROM (WITH active AS (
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
WHERE w.mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC'))),
changed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY COMPANY_CODE, WORK_ORDER_NO ORDER BY "COMPANY_CODE" DESC NULLS LAST, "DEPARTMENT" DESC NULLS LAST, "DONE_DATE" DESC NULLS LAST, "GROUP" DESC NULLS LAST, "REPORT_TYPE" DESC NULLS LAST, "WORK_ORDER_NO" DESC NULLS LAST, "SHOP" DESC NULLS LAST, "EQUIPMENT_CODE" DESC NULLS LAST, "EQUIPMENT_NAME" DESC NULLS LAST, "ELEMENT_CODE" DESC NULLS LAST, "ELEMENT_NAME" DESC NULLS LAST, "PRE_MOTOR_JT_1" DESC NULLS LAST, "PRE_DRIVEN_EQUIPMENT_JT_2" DESC NULLS LAST, "PRE_JT_3" DESC NULLS LAST, "PRE_JT_4" DESC NULLS LAST, "PRE_JT_5" DESC NULLS LAST, "PRE_JT_6" DESC NULLS LAST, "PRE_HEALTH_CONDITION" DESC NULLS LAST, "PRE_CHECKING_DATE" DESC NULLS LAST, "POST_MOTOR_JT_1" DESC NULLS LAST, "POST_DRIVEN_EQUIPMENT_JT_2" DESC NULLS LAST, "POST_JT_3" DESC NULLS LAST, "POST_JT_4" DESC NULLS LAST, "POST_JT_5" DESC NULLS LAST, "POST_JT_6" DESC NULLS LAST, "POST_HEALTH_CONDITION" DESC NULLS LAST, "POST_CHECKING_DATE" DESC NULLS LAST, "WORK_DONE_DETAIL" DESC NULLS LAST, "ACTION_TAKEN_DATE" DESC NULLS LAST, "MAN_HOURS" DESC NULLS LAST, "REMARKS" DESC NULLS LAST, "YEAR" DESC NULLS LAST, "MONTH" DESC NULLS LAST) AS rn
        FROM (SELECT *, strftime(DONE_DATE, '%Y') AS "YEAR", strftime(DONE_DATE, '%m') AS "MONTH" FROM (WITH active AS (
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
FROM batch w
JOIN active a
  ON a.mndp_comp_code = w.mncw_comp_code AND a.mndp_code = substr(w.mncw_mneq_code, 1, 3)
LEFT JOIN mmat_mneq e
  ON e.mneq_comp_code = w.mncw_comp_code AND e.mneq_code = w.mncw_mneq_code
LEFT JOIN mmat_mnec c
  ON c.mnec_comp_code = w.mncw_comp_code AND c.mnec_mneq_code = w.mncw_mneq_code
 AND c.mnec_chkpoint_code = w.mncw_mnec_chkpoint_code
WHERE w.mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')))
    ) WHERE rn = 1
)
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.COMPANY_CODE = s.COMPANY_CODE AND c.WORK_ORDER_NO = s.WORK_ORDER_NO)
UNION ALL
SELECT c.* FROM stored s JOIN changed c ON c.COMPANY_CODE = s.COMPANY_CODE AND c.WORK_ORDER_NO = s.WORK_ORDER_NO
UNION ALL
SELECT c.* FROM changed c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.COMPANY_CODE = c.COMPANY_CODE AND s.WORK_ORDER_NO = c.WORK_ORDER_NO)
