SELECT id, filename, create_date FROM campaign_staging
WHERE id NOT IN (SELECT id FROM campaign_outbox) AND id NOT IN (SELECT id FROM campaign_fact)
