"""DuckDB reference SQL for the document queries."""

from keyloom.queries import shop_sql as sql
from keyloom.queries.shop_sql import PAIRS, DEDUPLICATED_PAIRS, member

_MESSAGE = f"CASE WHEN jkey = 'message' THEN {sql.json_array_at('jvalue')} END"

FLATTEN_KV = (
    f"SELECT request_history_gid, object_ref_id, pos, jkey, jvalue FROM {PAIRS}"
)

FLATTEN_NESTED_KV = f"""
    SELECT request_history_gid, object_ref_id, outer_pos AS pos, inner_pair.pos AS msg_pos,
           {member("key")} AS msg_key, {member("value")} AS msg_value
    FROM {sql.unnest_with_position(f"(SELECT * RENAME (pos AS outer_pos) FROM {PAIRS})", _MESSAGE)} inner_pair"""

FLATTEN_DEEP_KV = f"""
    WITH RECURSIVE levels AS (
        SELECT request_history_gid, CAST(pos AS VARCHAR) AS pos_path, 1 AS depth, jkey, jvalue
        FROM {DEDUPLICATED_PAIRS}
        UNION ALL
        SELECT request_history_gid, pos_path || '.' || pos, depth + 1,
               {member("key")}, {member("value")}
        FROM {sql.unnest_with_position("levels", _MESSAGE)})
    SELECT * FROM levels WHERE ({_MESSAGE}) IS NULL"""

SEARCH_KV = f"""
    SELECT request_history_gid, object_ref_id, jkey, jvalue,
           CAST(length(jvalue) AS INTEGER) AS value_length
    FROM {PAIRS} WHERE contains(jkey, 'ANSWER')"""

VALIDATE_KV = f"""
    WITH
    requests AS (
        SELECT request_history_gid, properties, count(*) AS row_qty,
               json_type(CASE WHEN json_valid(properties) THEN properties END, '$.valueList') AS kind,
               CAST(len({sql.json_array_at("properties", "$.valueList")}) AS INTEGER) AS pair_qty
        FROM request_history GROUP BY request_history_gid, properties),
    with_bad_message AS (
        SELECT request_history_gid FROM {PAIRS}
        WHERE jkey = 'message' AND jvalue IS NOT NULL AND ({_MESSAGE}) IS NULL)
    SELECT request_history_gid,
           CASE WHEN properties IS NULL THEN 'null'
                WHEN NOT json_valid(properties) THEN 'not_json'
                WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'no_list'
                WHEN kind <> 'ARRAY' THEN 'not_array'
                WHEN pair_qty = 0 THEN 'empty'
                WHEN request_history_gid IN (SELECT * FROM with_bad_message) THEN 'bad_message'
                ELSE 'ok' END AS outcome,
           pair_qty, row_qty
    FROM requests"""

KV_KEY_PROFILE = f"""
    SELECT jkey, count(*) AS pair_qty, count(DISTINCT request_history_gid) AS request_qty,
           count(*) - count(jvalue) AS null_qty, count(DISTINCT jvalue) AS value_qty,
           CAST(max(length(jvalue)) AS INTEGER) AS max_length
    FROM {DEDUPLICATED_PAIRS} GROUP BY jkey"""

_LAST_VALUE = "last(jvalue ORDER BY pos) FILTER (jkey = '{0}') AS {0}"

KV_PIVOT = f"""
    SELECT request_history_gid, object_ref_id, status, channel,
           CAST(if(regexp_full_match(person_id, '-?[0-9]{{1,18}}'), person_id, NULL) AS BIGINT)
           AS person_id,
           CAST(if(regexp_full_match(amount, '-?[0-9]{{1,12}}([.][0-9][0-9]?)?'), amount, NULL)
                AS DECIMAL(14, 2)) AS amount,
           CASE urgent WHEN 'true' THEN true WHEN 'false' THEN false END AS urgent
    FROM (SELECT DISTINCT request_history_gid, object_ref_id FROM request_history)
    LEFT JOIN (
        SELECT request_history_gid,
               {sql.each("status, channel, person_id, amount, urgent", _LAST_VALUE)}
        FROM {DEDUPLICATED_PAIRS} GROUP BY request_history_gid)
    USING (request_history_gid)"""

KV_VALUE_HISTORY = f"""
    WITH
    statuses AS (
        SELECT object_ref_id, req_dttm, request_history_gid, {_LAST_VALUE.format("status")}
        FROM {DEDUPLICATED_PAIRS}
        WHERE jkey = 'status' AND object_ref_id IS NOT NULL AND req_dttm IS NOT NULL GROUP BY ALL),
    flagged AS (
        SELECT *, [status] IS DISTINCT FROM lag([status]) OVER (
                      PARTITION BY object_ref_id ORDER BY req_dttm, request_history_gid) AS begins
        FROM statuses),
    numbered AS (
        SELECT *, count(*) FILTER (begins) OVER (
                      PARTITION BY object_ref_id ORDER BY req_dttm, request_history_gid) AS version_no
        FROM flagged)
    SELECT object_ref_id, version_no, status, min(req_dttm) AS from_dttm,
           lead(min(req_dttm)) OVER (PARTITION BY object_ref_id ORDER BY version_no) AS to_dttm,
           count(*) AS request_qty
    FROM numbered GROUP BY object_ref_id, version_no, status"""
