-- DuckDB's names for the JSON types, with the usual ones.
SELECT * FROM (
    VALUES ('VARCHAR', 'string'), ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number'),
           ('BOOLEAN', 'boolean'), ('NULL', 'null'), ('ARRAY', 'array'), ('OBJECT', 'object')
) AS type_names (native_type, json_type)
