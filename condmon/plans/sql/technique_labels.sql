-- Method codes with technique letter, label and number of work orders.
SELECT mncw_mnef_mncm_code,
       CASE WHEN length(mncw_mnef_mncm_code) >= 5 THEN substr(mncw_mnef_mncm_code, 5, 1) END AS technique_code,
       CASE CASE WHEN length(mncw_mnef_mncm_code) >= 5 THEN substr(mncw_mnef_mncm_code, 5, 1) END
            WHEN 'V' THEN 'VIBRATION ANALYSIS' WHEN 'O' THEN 'OIL ANALYSIS'
            WHEN 'T' THEN 'THERMOGRAPHY' ELSE ' ' END AS technique_label,
       count(*) AS work_orders
FROM mmat_mncw GROUP BY mncw_mnef_mncm_code
