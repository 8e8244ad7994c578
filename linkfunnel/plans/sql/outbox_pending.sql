SELECT id, feedback_code, cdate FROM campaign_outbox
WHERE feedback_code NOT IN (SELECT feedback_code FROM send_response WHERE feedback_code IS NOT NULL)
