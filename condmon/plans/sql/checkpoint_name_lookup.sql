-- Checkpoint name per work order key: only an unambiguous name of at most 100 bytes.
WITH names AS (
    SELECT mnec_comp_code, mnec_mneq_code, mnec_chkpoint_code,
           CASE WHEN count(*) = 1 AND strlen(max(mnec_chkpoint_desc)) <= 100
                THEN replace(replace(max(mnec_chkpoint_desc), chr(10), ' '), chr(9), ' ') END AS element_name
    FROM mmat_mnec GROUP BY mnec_comp_code, mnec_mneq_code, mnec_chkpoint_code
), keys AS (
    SELECT DISTINCT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
           mncw_mnec_chkpoint_code AS element_code
    FROM mmat_mncw
    WHERE mncw_comp_code IS NOT NULL AND mncw_mneq_code IS NOT NULL
      AND mncw_mnec_chkpoint_code IS NOT NULL
)
SELECT k.company_code, k.equipment_code, k.element_code, n.element_name
FROM keys k LEFT JOIN names n
  ON n.mnec_comp_code = k.company_code AND n.mnec_mneq_code = k.equipment_code
 AND n.mnec_chkpoint_code = k.element_code
