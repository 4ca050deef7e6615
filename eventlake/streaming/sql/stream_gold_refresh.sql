SELECT * FROM {{gold_minutes}}
