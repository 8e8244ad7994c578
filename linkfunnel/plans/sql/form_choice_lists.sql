SELECT DISTINCT list_name, regexp_replace(value, '^\s+|\s+$', '', 'g') AS value FROM (
  SELECT 'department' AS list_name, department AS value FROM app_users
  UNION ALL SELECT 'region', region FROM dealer_dim
  UNION ALL SELECT 'zone', zone FROM dealer_dim
) WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
