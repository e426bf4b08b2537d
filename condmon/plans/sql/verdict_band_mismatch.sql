-- Rechecks whose stored verdict differs from the band of the peak post-repair reading.
SELECT DISTINCT company_code, work_order_no, done_on, post_max, post_health, band
FROM (
    SELECT mncw_comp_code AS company_code, mncw_work_order_no AS work_order_no,
           mncw_done_on AS done_on, post AS post_max, mncw_hth_chk2 AS post_health,
           CASE WHEN post < 4.50 THEN 'NORMAL' WHEN post <= 11.20 THEN 'ALERT' ELSE 'ALARM' END AS band,
           upper(trim(mncw_hth_chk2)) AS verdict
    FROM (SELECT *, greatest(CASE WHEN mncw_chk2_freq1 >= 0 THEN mncw_chk2_freq1 END, CASE WHEN mncw_chk2_freq2 >= 0 THEN mncw_chk2_freq2 END, CASE WHEN mncw_chk2_freq3 >= 0 THEN mncw_chk2_freq3 END, CASE WHEN mncw_chk2_freq4 >= 0 THEN mncw_chk2_freq4 END, CASE WHEN mncw_chk2_freq5 >= 0 THEN mncw_chk2_freq5 END, CASE WHEN mncw_chk2_freq6 >= 0 THEN mncw_chk2_freq6 END) AS post
          FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')))
)
WHERE post_max IS NOT NULL AND verdict IN ('NORMAL', 'ALERT', 'ALARM') AND verdict <> band
