SELECT DISTINCT filename, filename IN (SELECT filename FROM file_manifest WHERE filename IS NOT NULL) AS already_loaded
FROM upload_rows WHERE starts_with(filename, 'CUST_') AND suffix(filename, '.csv')
