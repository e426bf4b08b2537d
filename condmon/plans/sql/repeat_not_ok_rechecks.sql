-- Not-OK rechecks within 90 days of the previous not-OK recheck of the same checkpoint.
WITH c AS (
    SELECT DISTINCT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
           mncw_mnec_chkpoint_code AS element_code, mncw_work_order_no AS work_order_no,
           mncw_done_on AS done_on
    FROM mmat_mncw
    WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
      AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL
      AND mncw_work_order_no IS NOT NULL AND mncw_done_on IS NOT NULL
), d AS (
    SELECT company_code, equipment_code, element_code, done_on, max(work_order_no) AS last_wo
    FROM c GROUP BY ALL
), p AS (
    SELECT *, lag(done_on) OVER w AS previous_done_on, lag(last_wo) OVER w AS previous_work_order_no
    FROM d WINDOW w AS (PARTITION BY company_code, equipment_code, element_code ORDER BY done_on)
)
SELECT c.company_code, c.equipment_code, c.element_code, c.work_order_no, c.done_on,
       p.previous_work_order_no, p.previous_done_on,
       epoch(c.done_on - p.previous_done_on) / 86400.0 AS days_between
FROM c JOIN p USING (company_code, equipment_code, element_code, done_on)
WHERE p.previous_done_on IS NOT NULL AND epoch(c.done_on - p.previous_done_on) <= 90 * 86400
