-- Row count of each maintenance input, repeats and NULL keys included.
SELECT 'mmat_mncw' AS table_name, count(*) AS "rows" FROM mmat_mncw
UNION ALL SELECT 'mmat_mndp', count(*) FROM mmat_mndp
UNION ALL SELECT 'mmat_mneq', count(*) FROM mmat_mneq
UNION ALL SELECT 'mmat_mnec', count(*) FROM mmat_mnec
