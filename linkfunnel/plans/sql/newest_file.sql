SELECT max(filename) AS filename FROM upload_rows WHERE starts_with(filename, 'CUST_') AND suffix(filename, '.csv')
