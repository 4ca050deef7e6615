WITH raw_events AS {{stream_load_landing}}
SELECT * FROM {{gold_minutes}}
