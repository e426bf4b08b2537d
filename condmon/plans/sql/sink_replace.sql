-- Equipment rows with a name, tabs and newlines in the name turned into spaces.
SELECT mneq_comp_code, mneq_code, replace(replace(mneq_desc, chr(10), ' '), chr(9), ' ') AS mneq_desc
FROM mmat_mneq WHERE mneq_desc IS NOT NULL
