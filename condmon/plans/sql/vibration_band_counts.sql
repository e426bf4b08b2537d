-- Readings per technique letter, phase, position and severity band.
SELECT technique, phase, position, band, count(*) AS readings FROM (
    SELECT CASE WHEN length(mncw_mnef_mncm_code) >= 5 THEN substr(mncw_mnef_mncm_code, 5, 1) END AS technique,
           phase, position,
           CASE WHEN reading < 0 THEN NULL WHEN reading < 4.50 THEN 'Normal'
                WHEN reading <= 11.20 THEN 'Alert' ELSE 'Alarm' END AS band
    FROM (SELECT mncw_mnef_mncm_code,
                 unnest([{'phase': 'PRE', 'position': 1, 'reading': mncw_chk1_freq1},
                         {'phase': 'PRE', 'position': 2, 'reading': mncw_chk1_freq2},
                         {'phase': 'PRE', 'position': 3, 'reading': mncw_chk1_freq3},
                         {'phase': 'PRE', 'position': 4, 'reading': mncw_chk1_freq4},
                         {'phase': 'PRE', 'position': 5, 'reading': mncw_chk1_freq5},
                         {'phase': 'PRE', 'position': 6, 'reading': mncw_chk1_freq6},
                         {'phase': 'POST', 'position': 1, 'reading': mncw_chk2_freq1},
                         {'phase': 'POST', 'position': 2, 'reading': mncw_chk2_freq2},
                         {'phase': 'POST', 'position': 3, 'reading': mncw_chk2_freq3},
                         {'phase': 'POST', 'position': 4, 'reading': mncw_chk2_freq4},
                         {'phase': 'POST', 'position': 5, 'reading': mncw_chk2_freq5},
                         {'phase': 'POST', 'position': 6, 'reading': mncw_chk2_freq6}], recursive := true)
          FROM mmat_mncw)
    WHERE reading IS NOT NULL
) GROUP BY ALL
