-- Daily OK / not-OK counts of distinct changes, ignoring changes more than 2 days late.
WITH c AS (SELECT DISTINCT ON (chg_seq) * FROM mncw_increment),
m AS (SELECT *, max(mncw_done_on) OVER (ORDER BY chg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM c)
SELECT CAST(mncw_done_on AS DATE) AS done_day,
       count(*) FILTER (WHERE mncw_status = 'SNC') AS ok_changes,
       count(*) FILTER (WHERE mncw_status <> 'SNC') AS not_ok_changes
FROM m
WHERE mncw_done_on IS NOT NULL AND mncw_status IN ('SNC', 'DATC', 'DAMC', 'SNAC')
  AND NOT coalesce(epoch_us(prev) - epoch_us(mncw_done_on) > 172800000000, false)
GROUP BY 1
