-- Equipment name per work order key: only an unambiguous name of at most 100 bytes.
WITH names AS (
    SELECT mneq_comp_code, mneq_code,
           CASE WHEN count(*) = 1 AND strlen(max(mneq_desc)) <= 100
                THEN replace(replace(max(mneq_desc), chr(10), ' '), chr(9), ' ') END AS equipment_name
    FROM mmat_mneq GROUP BY mneq_comp_code, mneq_code
), keys AS (
    SELECT DISTINCT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code
    FROM mmat_mncw WHERE mncw_comp_code IS NOT NULL AND mncw_mneq_code IS NOT NULL
)
SELECT k.company_code, k.equipment_code, n.equipment_name
FROM keys k LEFT JOIN names n
  ON n.mneq_comp_code = k.company_code AND n.mneq_code = k.equipment_code
