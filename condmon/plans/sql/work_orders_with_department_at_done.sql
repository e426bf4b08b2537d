-- Reported work orders with their shop's department on the done date.
SELECT DISTINCT w.mncw_comp_code AS company_code, w.mncw_work_order_no AS work_order_no,
       w.mncw_done_on AS done_on, substr(w.mncw_mneq_code, 1, 3) AS shop,
       d.mndp_dept_code AS department, w.mncw_status AS status
FROM mmat_mncw w
LEFT JOIN (SELECT DISTINCT * FROM mmat_mndp) d
  ON d.mndp_comp_code = w.mncw_comp_code AND d.mndp_code = substr(w.mncw_mneq_code, 1, 3)
 AND d.mndp_start_date <= w.mncw_done_on
 AND (d.mndp_close_date IS NULL OR d.mndp_close_date >= w.mncw_done_on)
WHERE w.mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')
