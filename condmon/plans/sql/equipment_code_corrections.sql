-- Unknown equipment codes with the company's codes that differ by at most one character.
WITH known AS (
    SELECT DISTINCT mneq_comp_code AS company_code, mneq_code AS candidate
    FROM mmat_mneq WHERE mneq_code IS NOT NULL
), unknown AS (
    SELECT mncw_comp_code AS company_code, mncw_mneq_code AS equipment_code, count(DISTINCT mncw_work_order_no) AS orders
    FROM mmat_mncw
    WHERE mncw_comp_code IS NOT NULL AND mncw_mneq_code IS NOT NULL
      AND NOT EXISTS (FROM known k WHERE k.company_code = mncw_comp_code AND k.candidate = mncw_mneq_code)
    GROUP BY ALL
), near AS (
    SELECT u.company_code, u.equipment_code, k.candidate,
           levenshtein(upper(trim(u.equipment_code, ' ')), upper(trim(k.candidate, ' '))) AS distance
    FROM unknown u JOIN known k USING (company_code)
    WHERE distance <= 1
), nearest AS (
    SELECT company_code, equipment_code, distance, list(candidate ORDER BY candidate) AS candidates
    FROM near GROUP BY company_code, equipment_code, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY company_code, equipment_code)
)
SELECT company_code, equipment_code, orders, distance, coalesce(candidates, []) AS candidates,
       CASE WHEN len(candidates) = 1 THEN candidates[1] END AS suggested_code
FROM unknown LEFT JOIN nearest USING (company_code, equipment_code)
