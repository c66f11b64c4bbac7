"""DuckDB SQL equivalents of the queries in :mod:`tillhouse.queries.api`."""

from tillhouse.queries.shared_sql import (
    SUCCESSFUL_RESPONSES,
    SALE_COLUMNS,
    json_field_sql,
    json_fields_sql,
    unpaged_records_sql,
)

API_RETRY_OUTCOMES = """
    SELECT call_id, page, response_id, endpoint, attempt, status_code,
           coalesce(status_code < 400 AND json_valid(body), false) AS succeeded,
           [0, 1, 3][attempt] AS wait_seconds
    FROM api_responses WHERE attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY call_id, page
                               ORDER BY succeeded DESC, if(succeeded, attempt, -attempt)) = 1
"""

API_PAYLOAD_PROFILE = """
    SELECT response_id, endpoint, status_code, content_type,
           coalesce(strlen(body), 0) AS response_size,
           CASE WHEN json_type(payload) = 'ARRAY' THEN 'list'
                WHEN json_type(payload) = 'OBJECT' THEN 'dict'
                WHEN status_code = 200 AND payload IS NULL THEN 'non-json' END AS data_structure,
           CASE WHEN json_type(payload) = 'OBJECT' THEN list_filter(json_keys(payload),
               lambda key, place: list_position(json_keys(payload), key) = place)
           END AS object_keys,
           json_extract(payload, '$[0]')::VARCHAR AS sample_record
    FROM (SELECT *, CASE WHEN status_code = 200 THEN try_cast(body AS JSON) END AS payload
          FROM api_responses)
"""

_CONTIGUOUS_PAGES_CTE = f"""
    envelopes AS (
        SELECT call_id, endpoint, page,
               json_extract(CASE WHEN json_exists(payload, '$.data') THEN payload -> '$.data'
                                 WHEN json_exists(payload, '$.results') THEN payload -> '$.results'
                                 ELSE payload END, '$[*]') AS records,
               if(json_exists(payload, '$.pagination'), json_extract(payload, '$.pagination'),
                  json_extract(payload, '$.meta')) AS paging
        FROM {SUCCESSFUL_RESPONSES} WHERE page >= 1
        QUALIFY page = row_number() OVER (PARTITION BY call_id ORDER BY page)
    ), reached AS (
        SELECT *, min(page) FILTER (
                   len(records) = 0
                   OR page >= nullif({json_field_sql("paging", "$.total_pages", "BIGINT")}, 0)
               ) OVER (PARTITION BY call_id) AS final_page
        FROM envelopes
        QUALIFY page <= coalesce(final_page, page)
    )
"""

API_PAGED_SCAN = f"""
    WITH {_CONTIGUOUS_PAGES_CTE}
    SELECT call_id, page, position, complete, {json_fields_sql("record", SALE_COLUMNS)}
    FROM (SELECT call_id, page, generate_subscripts(records, 1)::INT AS position,
                 final_page IS NOT NULL AS complete, unnest(records) AS record
          FROM reached WHERE endpoint = 'sales')
"""

API_CALL_ENDS = f"""
    WITH {_CONTIGUOUS_PAGES_CTE}
    SELECT call_id, count(page) FILTER (len(records) > 0) AS last_page,
           count(final_page) > 0 AS complete
    FROM (SELECT DISTINCT call_id FROM api_responses WHERE page >= 1 AND attempt BETWEEN 1 AND 3)
    LEFT JOIN reached USING (call_id) GROUP BY call_id
"""

_USERS_JSON_EXPR = (
    "if(json_exists(payload, '$.users'), json_extract(payload, '$.users'), payload)"
)

API_KEYED_RECORDS = f"""
    SELECT call_id, position, {json_fields_sql("record", ["user_id", "name", "email", "age"])},
           CASE WHEN json_type(record, '$.address') = 'OBJECT' THEN struct_pack(
               town := {json_field_sql("record", "$.address.town")},
               zone := CASE WHEN json_type(record, '$.address.zone') = 'OBJECT' THEN struct_pack(
                   code := {json_field_sql("record", "$.address.zone.code", "INTEGER")},
                   rural := {json_field_sql("record", "$.address.zone.rural", "BOOLEAN")}) END
           ) END AS address,
           CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN list_transform(
               json_extract(record, '$.tags[*]'), lambda tag: {json_field_sql("tag", "$")}) END AS tags
    FROM {unpaged_records_sql("users", _USERS_JSON_EXPR)}
"""

API_OBJECT_FLATTEN = f"""
    WITH RECURSIVE nodes(call_id, keys, places, node) AS (
        SELECT call_id, []::VARCHAR[], []::BIGINT[], payload FROM {SUCCESSFUL_RESPONSES}
        WHERE endpoint = 'profile' AND page = 0 AND json_type(payload) = 'OBJECT'
        UNION ALL
        SELECT call_id, list_append(keys, unnest(json_keys(node))),
               list_append(places, generate_subscripts(json_keys(node), 1)),
               unnest(json_extract(node, '$.*'))
        FROM nodes WHERE json_type(node) = 'OBJECT'
    )
    SELECT call_id, array_to_string(keys, '.') AS path,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
           node ->> '$' AS value
    FROM nodes WHERE json_type(node) <> 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY call_id, path ORDER BY places DESC) = 1
"""
