-- Latest captured change per (company, work order number), NULL counting as a value.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mncw_comp_code, mncw_work_order_no ORDER BY chg_seq DESC) AS rn
    FROM mncw_increment
) WHERE rn = 1
