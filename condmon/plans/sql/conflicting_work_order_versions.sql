-- Work order numbers with differing rows within one company.
SELECT mncw_comp_code AS company_code, mncw_work_order_no AS work_order_no,
       count(*) AS versions, sum(n) AS "rows",
       list_sort(list(DISTINCT mncw_status) FILTER (WHERE mncw_status IS NOT NULL)) AS statuses
FROM (SELECT *, count(*) AS n FROM mmat_mncw
      WHERE mncw_comp_code IS NOT NULL AND mncw_work_order_no IS NOT NULL GROUP BY ALL)
GROUP BY mncw_comp_code, mncw_work_order_no
HAVING count(*) > 1
