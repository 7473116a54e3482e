WITH filled AS (
    UNPIVOT (SELECT 'city' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM city)
    ON COLUMNS(* EXCLUDE (table_name, table_rows))
    UNION ALL FROM (UNPIVOT (SELECT 'population' AS t, count(*) AS n, count(COLUMNS(*)) FROM population)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL FROM (UNPIVOT (SELECT 'airports' AS t, count(*) AS n, count(COLUMNS(*)) FROM airports)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL FROM (UNPIVOT (SELECT 'weather' AS t, count(*) AS n, count(COLUMNS(*)) FROM weather)
        ON COLUMNS(* EXCLUDE (t, n)))
    UNION ALL FROM (UNPIVOT (SELECT 'flight' AS t, count(*) AS n, count(COLUMNS(*)) FROM flight)
        ON COLUMNS(* EXCLUDE (t, n)))
)
SELECT f.table_name, column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       ordinal_position = 1 AS is_primary_key, table_rows, value AS filled_rows
FROM filled f JOIN information_schema.columns c ON c.table_name = f.table_name AND column_name = name
