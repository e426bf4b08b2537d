-- Repairs by age at their failure or, if they still hold, at 2024-07-01 12:00, and the share that survives each age.
WITH checks AS (
    SELECT DISTINCT mncw_comp_code AS c, mncw_mneq_code AS e, mncw_mnec_chkpoint_code AS p,
           substr(mncw_mnef_mncm_code, 5, 1) AS technique, mncw_done_on AS done_on, mncw_status AS status
    FROM mmat_mncw
    WHERE mncw_done_on <= TIMESTAMP '2024-07-01 12:00:00' AND length(mncw_mnef_mncm_code) >= 5
      AND c IS NOT NULL AND e IS NOT NULL AND p IS NOT NULL
), repairs AS (
    SELECT technique, done_on, (
        SELECT min(f.done_on) FROM checks f
        WHERE f.status IN ('DATC', 'DAMC', 'SNAC') AND f.c = r.c AND f.e = r.e AND f.p = r.p
          AND f.technique = r.technique AND f.done_on > r.done_on) AS failed_on
    FROM checks r WHERE status = 'SNC'
), ages AS (
    SELECT technique, failed_on IS NOT NULL AS failed,
           CAST(floor(epoch_us(coalesce(failed_on, TIMESTAMP '2024-07-01 12:00:00') - done_on) / 86400000000) AS BIGINT) AS age_days
    FROM repairs
), counts AS (
    SELECT technique, age_days, sum(count(*)) OVER (PARTITION BY technique ORDER BY age_days DESC) AS at_risk,
           count(*) FILTER (failed) AS failed
    FROM ages GROUP BY technique, age_days
)
SELECT technique, age_days, at_risk, failed,
       product(1 - failed / at_risk) OVER (PARTITION BY technique ORDER BY age_days) AS surviving
FROM counts WHERE failed > 0
