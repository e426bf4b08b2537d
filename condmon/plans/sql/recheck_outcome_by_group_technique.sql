-- OK / not-OK counts per company, group and technique letter over distinct reported rows.
SELECT mncw_comp_code AS company_code, mncw_group AS group_code,
       CASE WHEN length(mncw_mnef_mncm_code) >= 5 THEN substr(mncw_mnef_mncm_code, 5, 1) END AS technique,
       count(*) FILTER (WHERE mncw_status = 'SNC') AS ok_count,
       count(*) FILTER (WHERE mncw_status IN ('DATC', 'DAMC', 'SNAC')) AS not_ok_count,
       count(*) FILTER (WHERE mncw_status = 'SNC') / count(*)::DOUBLE AS ok_rate
FROM (SELECT DISTINCT * FROM mmat_mncw WHERE mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC'))
GROUP BY ALL
