SELECT user_id, id, name, email_id, mobile, department, emp_code, status, user_status
FROM app_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1
