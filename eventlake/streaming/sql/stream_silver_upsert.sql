SELECT * EXCLUDE (amount, preference) FROM {{ranked_deliveries}} WHERE preference = 1
