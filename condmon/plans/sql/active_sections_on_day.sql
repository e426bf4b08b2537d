-- Shop codes of K10 in force at midnight of 2024-07-01, any department and section.
SELECT DISTINCT mndp_code
FROM mmat_mndp
WHERE mndp_comp_code = 'K10'
  AND mndp_start_date <= TIMESTAMP '2024-07-01 00:00:00'
  AND TIMESTAMP '2024-07-01 00:00:00' <= coalesce(mndp_close_date, TIMESTAMP '2024-07-02 00:00:00')
  AND mndp_dept_code IS NOT NULL
  AND mndp_code IS NOT NULL
