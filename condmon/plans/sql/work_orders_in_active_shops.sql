-- Work orders whose shop is a section of their company in force at midnight of 2024-07-01.
SELECT w.* FROM mmat_mncw w
WHERE EXISTS (
    SELECT 1 FROM mmat_mndp d
    WHERE d.mndp_comp_code = w.mncw_comp_code
      AND d.mndp_code = substr(w.mncw_mneq_code, 1, 3)
      AND d.mndp_dept_code IS NOT NULL
      AND d.mndp_start_date <= TIMESTAMP '2024-07-01 00:00:00'
      AND TIMESTAMP '2024-07-01 00:00:00' <= coalesce(d.mndp_close_date, TIMESTAMP '2024-07-02 00:00:00')
)
