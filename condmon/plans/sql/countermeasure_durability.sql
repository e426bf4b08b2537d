-- Repairs done by 2024-04-02 naming each countermeasure, and those without a failed recheck in the next 90 days.
WITH repairs AS (
    SELECT DISTINCT mncw_comp_code AS c, mncw_mneq_code AS e, mncw_mnec_chkpoint_code AS p,
           mncw_work_order_no AS o, mncw_done_on AS done_on, mncw_countermeasure1 AS measures
    FROM mmat_mncw
    WHERE mncw_status = 'SNC' AND mncw_done_on <= TIMESTAMP '2024-04-02 00:00:00'
      AND c IS NOT NULL AND e IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL AND measures IS NOT NULL
), judged AS (
    SELECT measures, NOT EXISTS (
        SELECT 1 FROM mmat_mncw f
        WHERE f.mncw_status IN ('DATC', 'DAMC', 'SNAC') AND f.mncw_comp_code = r.c
          AND f.mncw_mneq_code = r.e AND f.mncw_mnec_chkpoint_code = r.p
          AND f.mncw_done_on > r.done_on AND f.mncw_done_on <= r.done_on + INTERVAL 90 DAY) AS held
    FROM repairs r
), named AS (
    SELECT held, unnest(list_distinct(list_transform(
        string_split_regex(lower(measures), '[,;.\t\n\r]'),
        lambda x: trim(regexp_replace(x, ' +', ' ', 'g'), ' ')))) AS countermeasure
    FROM judged
)
SELECT countermeasure, count(*) AS repairs, count(*) FILTER (held) AS held,
       count(*) FILTER (held) / count(*) AS held_rate
FROM named WHERE countermeasure <> ''
GROUP BY countermeasure
