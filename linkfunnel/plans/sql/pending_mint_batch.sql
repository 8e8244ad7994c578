SELECT id, cust_name, mobile, dealer_code, filename FROM campaign_staging ORDER BY id LIMIT 2000
