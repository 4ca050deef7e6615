SELECT * EXCLUDE (amount) FROM {{priced_events}}
