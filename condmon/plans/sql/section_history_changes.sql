-- Departments of every shop section, looked up day by day up to a day after the last change.
WITH rows AS (
    SELECT mndp_comp_code AS c, mndp_code AS s, mndp_dept_code AS d, mndp_start_date AS a, mndp_close_date AS z
    FROM mmat_mndp
    WHERE c IS NOT NULL AND s IS NOT NULL AND d IS NOT NULL AND a IS NOT NULL
), edge AS (
    SELECT min(a) AS first, CAST(greatest(max(a), max(z)) AS DATE) + 2 AS last FROM rows
), days AS (
    SELECT CAST(unnest(generate_series(CAST(CAST(first AS DATE) AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM edge
), sets AS (
    SELECT c, s, day, list_sort(list(DISTINCT d)) AS departments
    FROM rows JOIN days ON a <= day AND (z IS NULL OR z >= day)
    GROUP BY c, s, day
), marked AS (
    SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 OR lag(departments) OVER w IS DISTINCT FROM departments AS new
    FROM sets WINDOW w AS (PARTITION BY c, s ORDER BY day)
), numbered AS (
    SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY c, s ORDER BY day) AS run FROM marked
), runs AS (
    SELECT c, s, min(day) AS valid_from, max(day) AS valid_to, any_value(departments) AS departments
    FROM numbered GROUP BY c, s, run
)
SELECT c AS company_code, s AS section_code, valid_from,
       CASE WHEN valid_to < (SELECT last FROM edge) THEN valid_to END AS valid_to, departments,
       lag(departments) OVER (PARTITION BY c, s ORDER BY valid_from) AS previous_departments
FROM runs
