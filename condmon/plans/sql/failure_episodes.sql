-- Runs of consecutive not-OK rechecks per checkpoint, each with the OK recheck ending it.
WITH e AS (
    SELECT DISTINCT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
           mncw_mnec_chkpoint_code AS element_code, mncw_done_on AS done_on,
           mncw_work_order_no AS work_order_no, mncw_status AS status
    FROM mmat_mncw
    WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
      AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL
      AND mncw_done_on IS NOT NULL AND mncw_work_order_no IS NOT NULL
), n AS (
    SELECT *, coalesce(count(*) FILTER (WHERE status = 'SNC') OVER (
               PARTITION BY company_code, equipment_code, element_code
               ORDER BY done_on, work_order_no, status
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ok_before
    FROM e
), g AS (
    SELECT company_code, equipment_code, element_code, ok_before,
           count(*) FILTER (WHERE status <> 'SNC') AS not_ok_rechecks,
           arg_min(done_on, (done_on, work_order_no, status)) FILTER (WHERE status <> 'SNC') AS episode_start,
           arg_min(work_order_no, (done_on, work_order_no, status)) FILTER (WHERE status <> 'SNC') AS first_work_order_no,
           min(done_on) FILTER (WHERE status = 'SNC') AS episode_end
    FROM n GROUP BY ALL
)
SELECT company_code, equipment_code, element_code, episode_start, first_work_order_no, episode_end,
       not_ok_rechecks, episode_end IS NOT NULL AS resolved
FROM g WHERE not_ok_rechecks > 0
