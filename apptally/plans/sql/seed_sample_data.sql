SELECT * FROM (VALUES ('events', CAST(100000 AS BIGINT), true),
                      ('sessions', CAST(5000 AS BIGINT), true),
                      ('errors', CAST(2000 AS BIGINT), true)) AS t(table_name, rows, same_rows)
