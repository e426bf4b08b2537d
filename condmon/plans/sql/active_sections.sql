-- Distinct section rows in force at 2024-07-01 12:00:00, both ends inclusive.
SELECT DISTINCT mndp_comp_code, mndp_code, mndp_dept_code, mndp_start_date, mndp_close_date
FROM mmat_mndp
WHERE mndp_start_date <= TIMESTAMP '2024-07-01 12:00:00'
  AND (mndp_close_date IS NULL OR mndp_close_date >= TIMESTAMP '2024-07-01 12:00:00')
