-- Failed rechecks whose deadline the clock reached before an OK recheck of the checkpoint.
WITH changes AS (SELECT DISTINCT ON (chg_seq) * FROM mncw_increment),
timed AS (SELECT *, max(chg_at) OVER (ORDER BY chg_seq) AS clock FROM changes),
failures AS (
  SELECT f.*, (SELECT min(c.chg_seq) FROM timed c
               WHERE c.chg_seq >= f.chg_seq AND c.clock >= f.chg_at + INTERVAL 48 HOUR) AS reached
  FROM timed f
  WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
    AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL)
SELECT f.chg_seq, f.chg_at, f.mncw_comp_code AS company_code, f.mncw_work_order_no AS work_order_no,
       f.mncw_mneq_code AS equipment_code, f.mncw_mnec_chkpoint_code AS element_code, c.clock AS escalated_at
FROM failures f JOIN timed c ON c.chg_seq = f.reached
WHERE NOT EXISTS (SELECT 1 FROM changes o
  WHERE o.chg_seq > f.chg_seq AND o.chg_seq <= f.reached AND o.mncw_status = 'SNC'
    AND o.mncw_comp_code = f.mncw_comp_code AND o.mncw_mneq_code = f.mncw_mneq_code
    AND o.mncw_mnec_chkpoint_code = f.mncw_mnec_chkpoint_code)
