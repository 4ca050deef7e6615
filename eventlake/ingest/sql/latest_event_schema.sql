SELECT * FROM schema_registry WHERE subject = 'ecommerce_events-value' ORDER BY schema_version DESC LIMIT 1
