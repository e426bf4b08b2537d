-- One row per non-NULL reading with its vibration severity band.
SELECT mncw_comp_code, mncw_work_order_no, phase, position, reading,
       CASE WHEN reading < 0 THEN NULL WHEN reading < 4.50 THEN 'Normal'
            WHEN reading <= 11.20 THEN 'Alert' ELSE 'Alarm' END AS band
FROM (
SELECT mncw_comp_code, mncw_work_order_no, 'PRE' AS phase, 1 AS position, mncw_chk1_freq1 AS reading
FROM mmat_mncw WHERE mncw_chk1_freq1 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'PRE' AS phase, 2 AS position, mncw_chk1_freq2 AS reading
FROM mmat_mncw WHERE mncw_chk1_freq2 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'PRE' AS phase, 3 AS position, mncw_chk1_freq3 AS reading
FROM mmat_mncw WHERE mncw_chk1_freq3 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'PRE' AS phase, 4 AS position, mncw_chk1_freq4 AS reading
FROM mmat_mncw WHERE mncw_chk1_freq4 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'PRE' AS phase, 5 AS position, mncw_chk1_freq5 AS reading
FROM mmat_mncw WHERE mncw_chk1_freq5 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'PRE' AS phase, 6 AS position, mncw_chk1_freq6 AS reading
FROM mmat_mncw WHERE mncw_chk1_freq6 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'POST' AS phase, 1 AS position, mncw_chk2_freq1 AS reading
FROM mmat_mncw WHERE mncw_chk2_freq1 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'POST' AS phase, 2 AS position, mncw_chk2_freq2 AS reading
FROM mmat_mncw WHERE mncw_chk2_freq2 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'POST' AS phase, 3 AS position, mncw_chk2_freq3 AS reading
FROM mmat_mncw WHERE mncw_chk2_freq3 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'POST' AS phase, 4 AS position, mncw_chk2_freq4 AS reading
FROM mmat_mncw WHERE mncw_chk2_freq4 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'POST' AS phase, 5 AS position, mncw_chk2_freq5 AS reading
FROM mmat_mncw WHERE mncw_chk2_freq5 IS NOT NULL
UNION ALL
SELECT mncw_comp_code, mncw_work_order_no, 'POST' AS phase, 6 AS position, mncw_chk2_freq6 AS reading
FROM mmat_mncw WHERE mncw_chk2_freq6 IS NOT NULL
)
