SELECT filename, line_no, regexp_replace(mobile, '^\s+|\s+$', '', 'g') AS mobile, coalesce(regexp_full_match(regexp_replace(mobile, '^\s+|\s+$', '', 'g'), '[5-9][0-9]{9}'), false) AS valid FROM upload_rows
