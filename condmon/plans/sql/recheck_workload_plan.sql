-- Visits and labour per company, shop and week from 2024-07-01 to 2025-06-29.
WITH calendar AS (
    WITH planned AS (
        SELECT mnef_comp_code AS company_code, mnef_mneq_code AS equipment_code,
               mnef_mnec_chkpoint_code AS element_code, mnef_mncm_code[5] AS technique,
               min(mnef_interval_days) AS interval_days
        FROM mmat_mnef
        WHERE mnef_interval_days BETWEEN 1 AND 3650 AND length(mnef_mncm_code) >= 5
          AND mnef_comp_code IS NOT NULL AND mnef_mneq_code IS NOT NULL AND mnef_mnec_chkpoint_code IS NOT NULL
        GROUP BY ALL
    ), dated AS (
        SELECT p.*, (
            SELECT max(mncw_close_date) FROM mmat_mncw
            WHERE mncw_comp_code = p.company_code AND mncw_mneq_code = p.equipment_code
              AND mncw_mnec_chkpoint_code = p.element_code AND mncw_mnef_mncm_code[5] = p.technique
              AND mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')
              AND mncw_close_date <= TIMESTAMP '2024-07-01 12:00:00') AS last_recheck
        FROM planned p
    ), due AS (
        SELECT *, coalesce(CAST(last_recheck AS DATE) + CAST(interval_days AS INTEGER), DATE '2024-07-01') AS due_date
        FROM dated
    )
    SELECT *, CASE WHEN due_date < DATE '2024-07-01' THEN 'overdue'
                   WHEN due_date <= DATE '2024-07-07' THEN 'this_week' ELSE 'later' END AS due
    FROM due
), labour AS (
    SELECT mncw_comp_code, mncw_mnef_mncm_code[5] AS technique,
           CAST(sum(mncw_man_hours) AS DOUBLE) / count(mncw_man_hours) AS hours
    FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC'))
    WHERE length(mncw_mnef_mncm_code) >= 5
    GROUP BY ALL
), visits AS (
    SELECT company_code, substr(equipment_code, 1, 3) AS shop, technique, CAST(unnest(generate_series(
        CAST(greatest(due_date, DATE '2024-07-01') AS TIMESTAMP), TIMESTAMP '2025-06-29',
        to_days(CAST(interval_days AS INTEGER)))) AS DATE) AS day
    FROM calendar
)
SELECT company_code, shop, CAST(date_trunc('week', day) AS DATE) AS week,
       count(*) AS visits, sum(coalesce(hours, 0)) AS man_hours
FROM visits v LEFT JOIN labour l ON l.mncw_comp_code = v.company_code AND l.technique = v.technique
GROUP BY ALL
