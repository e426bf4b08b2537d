-- OK / not-OK counts per company, shop and month over distinct reported rows.
SELECT mncw_comp_code AS company_code, substr(mncw_mneq_code, 1, 3) AS shop,
       CAST(date_trunc('month', mncw_done_on) AS DATE) AS month,
       count(*) FILTER (WHERE mncw_status = 'SNC') AS ok_count,
       count(*) FILTER (WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC')) AS not_ok_count,
       count(*) FILTER (WHERE mncw_status = 'SNC') / count(*)::DOUBLE AS ok_rate
FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC'))
WHERE mncw_done_on IS NOT NULL
GROUP BY ALL
