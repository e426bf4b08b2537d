-- Each bad vibration finding with the nearest oil check of its machine within 30 days.
WITH checks AS (
    SELECT DISTINCT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code, mncw_work_order_no AS work_order_no,
           mncw_start_time AS checked_on, mncw_hth_chk1 AS health, substr(mncw_mnef_mncm_code, 5, 1) AS technique
    FROM mmat_mncw
    WHERE company_code IS NOT NULL AND equipment_code IS NOT NULL AND work_order_no IS NOT NULL AND checked_on IS NOT NULL
)
SELECT v.company_code, v.equipment_code, v.work_order_no, v.checked_on, v.health,
       o.work_order_no AS oil_work_order_no, o.checked_on AS oil_checked_on, o.health AS oil_health,
       o.health IN ('ALERT', 'ALARM') AS confirmed
FROM checks v
LEFT JOIN checks o
  ON o.technique = 'O' AND o.health IN ('NORMAL', 'ALERT', 'ALARM')
 AND o.company_code = v.company_code AND o.equipment_code = v.equipment_code
 AND o.checked_on BETWEEN v.checked_on - INTERVAL 30 DAY AND v.checked_on + INTERVAL 30 DAY
WHERE v.technique = 'V' AND v.health IN ('ALERT', 'ALARM')
QUALIFY row_number() OVER (
    PARTITION BY v.company_code, v.equipment_code, v.work_order_no, v.checked_on, v.health
    ORDER BY abs(epoch_us(o.checked_on) - epoch_us(v.checked_on)), o.checked_on, o.work_order_no, o.health) = 1
