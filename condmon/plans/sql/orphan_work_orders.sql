-- Reported work orders whose equipment, checkpoint or shop section is unknown.
SELECT DISTINCT * FROM (
    SELECT w.mncw_comp_code AS company_code, w.mncw_work_order_no AS work_order_no,
           w.mncw_mneq_code AS equipment_code, w.mncw_mnec_chkpoint_code AS element_code,
           NOT EXISTS (SELECT 1 FROM mmat_mneq e WHERE e.mneq_comp_code = w.mncw_comp_code
                       AND e.mneq_code = w.mncw_mneq_code) AS missing_equipment,
           NOT EXISTS (SELECT 1 FROM mmat_mnec c WHERE c.mnec_comp_code = w.mncw_comp_code
                       AND c.mnec_mneq_code = w.mncw_mneq_code
                       AND c.mnec_chkpoint_code = w.mncw_mnec_chkpoint_code) AS missing_checkpoint,
           NOT EXISTS (SELECT 1 FROM mmat_mndp d WHERE d.mndp_comp_code = w.mncw_comp_code
                       AND d.mndp_code = substr(w.mncw_mneq_code, 1, 3)) AS missing_section
    FROM mmat_mncw w
    WHERE w.mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')
) WHERE missing_equipment OR missing_checkpoint OR missing_section
