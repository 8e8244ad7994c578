SELECT id, user_id FROM app_users WHERE user_status = 'Active' AND user_id IS NOT NULL
