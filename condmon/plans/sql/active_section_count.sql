-- Number of distinct section rows in force at 2024-07-01 12:00:00.
SELECT count(*) AS sections FROM (
    SELECT DISTINCT * FROM mmat_mndp
    WHERE mndp_start_date <= TIMESTAMP '2024-07-01 12:00:00'
      AND (mndp_close_date IS NULL OR mndp_close_date >= TIMESTAMP '2024-07-01 12:00:00')
)
