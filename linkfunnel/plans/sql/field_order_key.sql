SELECT 'region' AS kind, region AS name, CAST(coalesce(list_position(['Central', 'East', 'North', 'PMB', 'South', 'West'], region), 0) AS INTEGER) AS order_key
FROM (SELECT DISTINCT region FROM dealer_dim)
UNION ALL
SELECT 'zone', zone, CAST(coalesce(list_position(['UP', 'West', 'UK', 'PMB', 'Bihar', 'Punjab', 'HP', 'JK', 'CH', 'Rajasthan', 'Jharkhand', 'Chhattisgarh', 'UP Central', 'Delhi'], zone), 0) AS INTEGER)
FROM (SELECT DISTINCT zone FROM dealer_dim)
