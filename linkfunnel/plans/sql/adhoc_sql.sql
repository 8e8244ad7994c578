SELECT d.region, count(*) AS fact_rows, count(f.feedback_date) AS with_feedback FROM campaign_fact f JOIN dealer_dim d ON f.dealer_code = d.dealer_code GROUP BY d.region
