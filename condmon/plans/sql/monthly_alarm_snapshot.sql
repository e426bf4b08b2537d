-- Checkpoints standing in alarm / alert by their latest recheck at each month end to June 2024.
WITH cand AS (
    SELECT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
           mncw_mnec_chkpoint_code AS element_code, mncw_close_date AS close_date,
           mncw_work_order_no AS work_order_no, mncw_status AS status, mncw_hth_chk2 AS post_health,
           CAST(date_trunc('month', mncw_close_date) AS DATE) AS month
    FROM mmat_mncw
    WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
      AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL
      AND mncw_close_date IS NOT NULL
), cal AS (
    SELECT company_code,
           CAST(unnest(generate_series(min(month), DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM cand GROUP BY company_code HAVING min(month) <= DATE '2024-06-01'
), latest AS (
    SELECT cal.company_code, cal.month, c.post_health,
           row_number() OVER (PARTITION BY cal.company_code, cal.month, c.equipment_code, c.element_code
                              ORDER BY c.close_date DESC, c.work_order_no DESC NULLS LAST,
                                       c.status DESC NULLS LAST, c.post_health DESC NULLS LAST) AS rn
    FROM cal JOIN cand c ON c.company_code = cal.company_code
     AND c.close_date < cal.month + INTERVAL 1 MONTH
)
SELECT company_code, month, count(*) AS checkpoints,
       count(*) FILTER (WHERE post_health = 'ALARM') AS alarm,
       count(*) FILTER (WHERE post_health = 'ALERT') AS alert
FROM latest WHERE rn = 1 GROUP BY ALL
