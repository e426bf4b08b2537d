-- Dimension keys held by more than one row, with distinct names (NULL is a name).
SELECT 'equipment' AS dimension, mneq_comp_code AS company_code, mneq_code AS equipment_code,
       CAST(NULL AS VARCHAR) AS element_code, count(*) AS "rows",
       count(DISTINCT mneq_desc) + max(CASE WHEN mneq_desc IS NULL THEN 1 ELSE 0 END) AS distinct_names
FROM mmat_mneq GROUP BY mneq_comp_code, mneq_code HAVING count(*) > 1
UNION ALL
SELECT 'checkpoint', mnec_comp_code, mnec_mneq_code, mnec_chkpoint_code, count(*),
       count(DISTINCT mnec_chkpoint_desc) + max(CASE WHEN mnec_chkpoint_desc IS NULL THEN 1 ELSE 0 END)
FROM mmat_mnec GROUP BY mnec_comp_code, mnec_mneq_code, mnec_chkpoint_code HAVING count(*) > 1
