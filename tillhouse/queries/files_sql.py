"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.files`.

DuckDB cannot parse CSV text from a column, so the CSV queries are tested against a plain parser.
"""

from tillhouse.queries.shared_sql import SALE_COLUMNS, json_fields_sql

JSONL_FILES_SCAN = rf"""
    SELECT file_path, line_no, json_type(record) IS DISTINCT FROM 'OBJECT' AS is_corrupt,
           {json_fields_sql("record", SALE_COLUMNS)}
    FROM (SELECT *, try_cast(line AS JSON) AS record
          FROM (SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no,
                       unnest(lines) AS line
                FROM (SELECT file_path, string_split(content, chr(10)) AS lines FROM landing_files
                      WHERE lower(file_format) = 'json')))
    WHERE NOT regexp_full_match(line, '[ \t\r]*')
"""
