-- Silver with each event's amount.
SELECT * EXCLUDE (deliveries, preference) FROM {{ranked_deliveries}} WHERE preference = 1
