-- Overlapping validity periods of distinct section rows of one company and code.
WITH s AS (SELECT DISTINCT * FROM mmat_mndp
           WHERE mndp_comp_code IS NOT NULL AND mndp_code IS NOT NULL AND mndp_start_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY mndp_comp_code, mndp_code
                                   ORDER BY mndp_start_date NULLS FIRST, mndp_dept_code NULLS FIRST,
                                            mndp_close_date NULLS FIRST) AS pos FROM s)
SELECT a.mndp_comp_code AS company_code, a.mndp_code AS section_code,
       a.mndp_dept_code AS dept_a, a.mndp_start_date AS start_a, a.mndp_close_date AS close_a,
       b.mndp_dept_code AS dept_b, b.mndp_start_date AS start_b, b.mndp_close_date AS close_b
FROM r a JOIN r b ON a.mndp_comp_code = b.mndp_comp_code AND a.mndp_code = b.mndp_code AND a.pos < b.pos
WHERE (b.mndp_close_date IS NULL OR a.mndp_start_date <= b.mndp_close_date)
  AND (a.mndp_close_date IS NULL OR b.mndp_start_date <= a.mndp_close_date)
