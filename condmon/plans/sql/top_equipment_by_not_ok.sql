-- Ten machines per company with the most distinct not-OK work orders.
SELECT company_code, rank, equipment_code, not_ok_orders FROM (
    SELECT company_code, equipment_code, not_ok_orders,
           CAST(row_number() OVER (PARTITION BY company_code ORDER BY not_ok_orders DESC, equipment_code) AS INTEGER) AS rank
    FROM (SELECT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code,
                 count(DISTINCT mncw_work_order_no) AS not_ok_orders
          FROM mmat_mncw
          WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC') AND mncw_comp_code IS NOT NULL
            AND mncw_mneq_code IS NOT NULL AND mncw_work_order_no IS NOT NULL
          GROUP BY ALL)
) WHERE rank <= 10
