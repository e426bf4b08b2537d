-- Per capture day: changes, changes about work done over 7 days earlier, out-of-sequence arrivals.
WITH c AS (SELECT DISTINCT ON (chg_seq) * FROM mncw_increment),
m AS (SELECT *, max(chg_at) OVER (ORDER BY chg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM c)
SELECT CAST(chg_at AS DATE) AS capture_day, count(*) AS changes,
       count(*) FILTER (WHERE epoch(chg_at - mncw_done_on) > 7 * 86400) AS late_done,
       count(*) FILTER (WHERE chg_at < prev_max) AS out_of_order
FROM m GROUP BY ALL
