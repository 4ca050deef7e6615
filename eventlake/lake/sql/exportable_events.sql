-- Bronze as the lake holds it. The way through text gives the nearest double.
SELECT * REPLACE (price::VARCHAR::DOUBLE AS price) FROM {{bronze_events}}
