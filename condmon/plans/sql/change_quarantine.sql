-- Captured changes without a key, with an unknown status, or updating an order nobody knows.
WITH changes AS (
    SELECT DISTINCT chg_seq, chg_at, chg_op, mncw_comp_code AS c, mncw_work_order_no AS o, mncw_status AS status
    FROM mncw_increment
), checked AS (
    SELECT *, list_filter([
        CASE WHEN c IS NULL OR o IS NULL THEN 'no_key' END,
        CASE WHEN chg_op = 'U' AND c IS NOT NULL AND o IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM mmat_mncw WHERE mncw_comp_code = c AND mncw_work_order_no = o)
              AND NOT EXISTS (SELECT 1 FROM changes e WHERE e.c = x.c AND e.o = x.o AND e.chg_seq < x.chg_seq)
             THEN 'unknown_order' END,
        CASE WHEN status IS NULL OR status NOT IN ('SNC', 'DATC', 'DAMC', 'SNAC', 'OPEN', 'CNCL') THEN 'unknown_status' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM changes x
)
SELECT chg_seq, chg_at, chg_op, c AS company_code, o AS work_order_no, status, reasons
FROM checked WHERE len(reasons) > 0
