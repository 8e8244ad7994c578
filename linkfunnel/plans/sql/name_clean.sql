WITH n AS (SELECT filename, line_no, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS cust_name FROM upload_rows)
SELECT filename, line_no, cust_name, regexp_replace(regexp_replace(cust_name, '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g') AS clean_name FROM n
