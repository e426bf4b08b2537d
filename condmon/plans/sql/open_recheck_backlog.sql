-- Open work orders at 2024-07-01 12:00:00 by company, shop and age band.
SELECT mncw_comp_code AS company_code, substr(mncw_mneq_code, 1, 3) AS shop,
       CASE WHEN mncw_start_time IS NULL OR mncw_start_time > TIMESTAMP '2024-07-01 12:00:00' THEN 'unknown'
            WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' ELSE 'over 365' END AS age_band,
       count(DISTINCT (mncw_comp_code, mncw_work_order_no)) AS open_orders
FROM (SELECT *, floor(epoch(TIMESTAMP '2024-07-01 12:00:00' - mncw_start_time) / 86400) AS age
      FROM mmat_mncw
      WHERE mncw_close_date IS NULL AND (mncw_status IS NULL OR mncw_status <> 'CNCL'))
GROUP BY ALL
