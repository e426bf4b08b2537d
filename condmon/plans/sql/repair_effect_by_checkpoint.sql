-- Mean peak reading before / after and mean reduction per checkpoint, distinct reported rows.
SELECT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
       mncw_mnec_chkpoint_code AS element_code, count(*) AS rechecks,
       avg(pre::DOUBLE) AS mean_pre_max, avg(post::DOUBLE) AS mean_post_max,
       avg(pre::DOUBLE - post::DOUBLE) AS mean_reduction
FROM (SELECT *, greatest(CASE WHEN mncw_chk1_freq1 >= 0 THEN mncw_chk1_freq1 END, CASE WHEN mncw_chk1_freq2 >= 0 THEN mncw_chk1_freq2 END, CASE WHEN mncw_chk1_freq3 >= 0 THEN mncw_chk1_freq3 END, CASE WHEN mncw_chk1_freq4 >= 0 THEN mncw_chk1_freq4 END, CASE WHEN mncw_chk1_freq5 >= 0 THEN mncw_chk1_freq5 END, CASE WHEN mncw_chk1_freq6 >= 0 THEN mncw_chk1_freq6 END) AS pre, greatest(CASE WHEN mncw_chk2_freq1 >= 0 THEN mncw_chk2_freq1 END, CASE WHEN mncw_chk2_freq2 >= 0 THEN mncw_chk2_freq2 END, CASE WHEN mncw_chk2_freq3 >= 0 THEN mncw_chk2_freq3 END, CASE WHEN mncw_chk2_freq4 >= 0 THEN mncw_chk2_freq4 END, CASE WHEN mncw_chk2_freq5 >= 0 THEN mncw_chk2_freq5 END, CASE WHEN mncw_chk2_freq6 >= 0 THEN mncw_chk2_freq6 END) AS post
      FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')))
WHERE mncw_comp_code IS NOT NULL AND mncw_mneq_code IS NOT NULL AND mncw_mnec_chkpoint_code IS NOT NULL
GROUP BY ALL
