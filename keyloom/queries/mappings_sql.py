"""DuckDB SQL equivalents of the metadata queries."""

from keyloom.plans.mappings import MAPPING_DIMENSION
from keyloom.queries import shop_sql as sql
from keyloom.queries.shop_sql import (
    LOAD_DAY,
    TEXT_DATES,
    each,
    json_integer_field,
    member,
    valid_on,
)

_KEY = ", ".join(MAPPING_DIMENSION.keys)
_TRACKED = ", ".join(MAPPING_DIMENSION.tracked)
_COLUMN_KEY = "schema_stg, table_name_stg, column_name_stg"
_TARGET_KEY = "src_stm_id, schema_rdv, table_name_rdv"
_HASH = f"md5(concat({each(_TRACKED, sql.business_key('{0}'))}))"
_MAPPINGS = sql.current_versions("prm_s2t_rdv")
_RULES = sql.current_versions("prm_s2t_rdv_rule")
_SDV_SCHEMA = "if(starts_with(schema_stg, 'stg'), 'sdv' || schema_stg[4:], schema_stg)"

_REGISTERED_TABLES = """(
    SELECT 'stg_' || parent.nm AS schema_nm, child.nm AS table_nm,
           schema_nm || '.' || table_nm AS source_nm, child.src_stm_id AS id
    FROM prm_src_stm child JOIN prm_src_stm parent ON parent.src_stm_id = child.prn_src_stm_id)"""

_RESOLVED_SOURCES = f"(SELECT source_nm, min(id) AS id FROM {_REGISTERED_TABLES} GROUP BY ALL HAVING count(*) = 1)"


def _exists_in_catalog(condition: str) -> str:
    return f"""EXISTS (
        SELECT 1 FROM column_catalog
        WHERE table_schema = {_SDV_SCHEMA} AND table_name = table_name_stg AND {condition})"""


_HAS_GK_PK = _exists_in_catalog("column_name = 'gk_pk'")

SINGLE_SOURCE = """
    SELECT if(count(*) = 1, min(schema_stg), NULL) AS schema_stg,
           CASE WHEN count(*) > 1 THEN 'Too many sources'
                WHEN count(schema_stg) = 0 THEN 'Source is null' END AS err
    FROM (SELECT DISTINCT schema_stg FROM stg_s2t_rdv)"""


def _build_merge_ctes(scope_condition: str) -> str:
    return f"""
        WITH
        history AS MATERIALIZED (SELECT *, row_number() OVER () AS version_no FROM prm_s2t_rdv),
        valid AS (SELECT *, {_HASH} AS hash FROM history WHERE {valid_on()} AND {scope_condition}),
        pending AS (
            SELECT *, {_HASH} AS hash FROM stg_s2t_rdv
            WHERE apply_f = 0 AND {each(_KEY, "{0} IS NOT NULL", " AND ")} AND {scope_condition}
            QUALIFY row_no = max(row_no) OVER (PARTITION BY {_KEY})),
        compared AS (
            SELECT row_no, min(v.src_stm_id) AS inherited_id,
                   CASE WHEN count(v.hash) = 0 THEN 'new'
                        WHEN bool_or(v.hash <> p.hash) THEN 'changed'
                        ELSE 'unchanged' END AS change_tp
            FROM pending p LEFT JOIN valid v USING ({_KEY}) GROUP BY row_no),
        applied AS (
            SELECT pending.*, change_tp, if(change_tp = 'new', id, inherited_id) AS src_stm_id
            FROM pending JOIN compared USING (row_no)
            LEFT JOIN {_RESOLVED_SOURCES} ON source_nm = schema_stg || '.' || table_name_stg
            WHERE change_tp <> 'unchanged'),
        vanished AS (
            SELECT version_no FROM valid ANTI JOIN stg_s2t_rdv USING ({_KEY})
            WHERE schema_stg IN (SELECT schema_stg FROM stg_s2t_rdv)),
        verdict AS (
            SELECT schema_stg,
                   coalesce(err, (SELECT min('The src_stm_id in sys_dwh.prm_src_stm is empty')
                                  FROM applied WHERE change_tp = 'new' AND src_stm_id IS NULL)) AS err
            FROM ({SINGLE_SOURCE}))"""


def _build_merged_history_sql(scope_condition: str) -> str:
    return f"""{_build_merge_ctes(scope_condition)},
        ending AS (
            SELECT version_no FROM vanished
            UNION ALL SELECT version_no FROM valid SEMI JOIN applied USING ({_KEY})),
        merged AS (
            SELECT * EXCLUDE (version_no)
                     REPLACE (if(version_no IN (SELECT * FROM ending), {LOAD_DAY} - 1, end_dt) AS end_dt)
            FROM history
            UNION ALL BY NAME
            SELECT {_KEY}, {_TRACKED}, upd_user, src_stm_id, {LOAD_DAY} AS eff_dt,
                   DATE '9999-12-31' AS end_dt
            FROM applied)
        SELECT {TEXT_DATES} FROM merged m
        WHERE (SELECT err IS NULL FROM verdict) AND (m.eff_dt > m.end_dt) IS NOT TRUE
        UNION ALL
        SELECT {TEXT_DATES} FROM prm_s2t_rdv WHERE (SELECT err IS NOT NULL FROM verdict)"""


SYNC_MAPPINGS = _build_merged_history_sql("true")

SYNC_MAPPINGS_ONE_TABLE = _build_merged_history_sql(
    "schema_stg = 'stg_shop' AND table_name_stg = 'order_lines'"
)

SYNC_MAPPINGS_RUN_LOG = f"""{_build_merge_ctes("true")}
    SELECT if(err IS NULL, schema_stg, NULL) AS schema_stg,
           (SELECT count(*) FROM applied WHERE change_tp = 'new' AND err IS NULL) AS ins_qty,
           (SELECT count(*) FROM applied WHERE change_tp = 'changed' AND err IS NULL) AS upd_qty,
           (SELECT count(*) FROM vanished WHERE err IS NULL) AS del_qty,
           CAST(if(err IS NULL, 1, 3) AS SMALLINT) AS log_tp, err
    FROM verdict"""

CLASSIFY_CHANGES = f"""{_build_merge_ctes("true")}
    SELECT {_KEY}, change_tp FROM pending JOIN compared USING (row_no)"""

MARK_APPLIED = f"""{_build_merge_ctes("true")}
    SELECT s.row_no, if(a.row_no IS NULL, s.apply_f, 1) AS apply_f
    FROM stg_s2t_rdv s LEFT JOIN applied a USING ({_KEY})"""


def _build_violations_sql(violation_type: str, columns: str, condition: str) -> str:
    select_template = f"SELECT row_no, '{violation_type}' AS violation, '{{0}}' AS column_name FROM stg_s2t_rdv"
    return each(columns, f"{select_template} WHERE {condition}", " UNION ALL ")


_NAME_COLUMNS = """table_name_stg, column_name_stg, datatype_stg, schema_rdv, table_name_rdv,
    column_name_rdv, datatype_rdv"""
_TEXT_COLUMNS = "column_comment_stg, algorithm, column_comment_rdv"

CONFORM_TABLE = f"""
    {_build_violations_sql("not_null", _KEY, "{0} IS NULL")}
    UNION ALL {_build_violations_sql("too_long", "schema_stg, key_type_src", "length({0}) > 20")}
    UNION ALL {_build_violations_sql("too_long", _NAME_COLUMNS, "length({0}) > 50")}
    UNION ALL {_build_violations_sql("too_long", "table_comment_stg", "length({0}) > 255")}
    UNION ALL {_build_violations_sql("too_long", _TEXT_COLUMNS, "length({0}) > 4000")}
    UNION ALL
    SELECT row_no, 'not_unique', '*' FROM stg_s2t_rdv WHERE {each(_KEY, "{0} IS NOT NULL", " AND ")}
    QUALIFY count(*) OVER (PARTITION BY {_KEY}) > 1"""

SNAPSHOT_SUMMARY = """
    SELECT count(*) AS row_qty, max(row_no) AS max_row_no, max(upd_user) AS max_upd_user
    FROM stg_s2t_rdv"""

SCOPE_FILTER = """
    SELECT * FROM stg_s2t_rdv
    WHERE schema_stg = 'stg_shop' AND table_name_stg = 'order_lines' AND apply_f = 0"""

HASH_DIFF = f"SELECT row_no, {_HASH} AS hash_diff FROM stg_s2t_rdv"

HASH_DIFF_MISSES = f"""
    SELECT row_no,
           concat_ws(',', {each(_TRACKED, "if(bool_or(s.{0} IS DISTINCT FROM v.{0}), '{0}', NULL)")})
           AS changed_columns
    FROM (SELECT *, {_HASH} AS hash FROM stg_s2t_rdv) s
    JOIN (SELECT *, {_HASH} AS hash FROM {_MAPPINGS}) v USING ({_KEY}, hash)
    GROUP BY row_no HAVING changed_columns <> ''"""

AS_OF = f"SELECT {TEXT_DATES} FROM {_MAPPINGS}"

CURRENT_VERSION_COUNTS = f"""
    SELECT *, CAST(sum(version_qty) OVER (PARTITION BY {_KEY}) AS BIGINT) AS key_version_qty
    FROM (SELECT {_KEY}, src_stm_id, {_HASH} AS hash_diff, count(*) AS version_qty
          FROM {_MAPPINGS} GROUP BY ALL)"""

FIND_STAGING_TABLES = f"""
    SELECT src_stm_id, {_SDV_SCHEMA} || '.' || table_name_stg AS tbl_nm_sdv,
           count(*) FILTER (trim(ref_to_stg, ' ') <> '') > 0 AS has_reference,
           bool_or(is_keyed) AS has_gk_pk, has_reference OR has_gk_pk AS qualifies
    FROM (SELECT *, {_HAS_GK_PK} AS is_keyed FROM {_MAPPINGS})
    WHERE src_stm_id IS NOT NULL AND tbl_nm_sdv IS NOT NULL
    GROUP BY src_stm_id, tbl_nm_sdv"""

TABLES_WITH_COLUMN = f"SELECT src_stm_id, {_KEY} FROM {_MAPPINGS} WHERE {_HAS_GK_PK}"

MAPPING_DRIFT = f"""
    WITH
    mapped AS (
        SELECT *, {_exists_in_catalog("true")} AS has_table FROM {_MAPPINGS}
        WHERE {each(_COLUMN_KEY, "{0} IS NOT NULL", " AND ")})
    SELECT {_COLUMN_KEY}, 'no_table' AS finding FROM mapped WHERE NOT has_table
    UNION
    SELECT {_COLUMN_KEY}, 'no_column' FROM mapped
    WHERE has_table AND NOT {_exists_in_catalog("column_name = column_name_stg")}
    UNION
    SELECT {_COLUMN_KEY}, 'type_differs' FROM mapped
    WHERE {_exists_in_catalog("column_name = column_name_stg AND data_type <> datatype_stg")}
    UNION
    SELECT {_COLUMN_KEY}, 'no_gk_column' FROM mapped
    WHERE has_table AND regexp_matches(ref_to_stg, '^ *(stg|[[])')
      AND NOT {_exists_in_catalog("column_name = 'gk_' || column_name_stg")}"""

REFERENCE_COLUMNS = f"""
    SELECT DISTINCT {_COLUMN_KEY}, ref_to_hub, ref_to_stg,
           CASE WHEN regexp_matches(ref_to_stg, '^ *stg') THEN 'direct'
                WHEN regexp_matches(ref_to_stg, '^ *[[]') THEN 'routed' ELSE 'skipped' END AS ref_tp
    FROM {_MAPPINGS} WHERE trim(ref_to_stg, ' ') <> ''"""

_ROUTES = sql.json_objects("ref_to_stg")

ROUTE_RECORDS = f"""
    SELECT {_COLUMN_KEY}, pos, {member("tbl_nm")} AS tbl_nm, {member("fld_nm")} AS fld_nm,
           translate({member("val")}, '[]', '') AS val_list, {member("ref_to_hub")} AS ref_to_hub
    FROM {sql.unnest_with_position(f"(SELECT DISTINCT {_COLUMN_KEY}, ref_to_stg FROM {_MAPPINGS})", _ROUTES)}"""

RESOLVE_SOURCE = f"""
    WITH
    numbered AS MATERIALIZED (SELECT ref_to_stg, row_number() OVER () AS mapping_no FROM {_MAPPINGS}),
    used AS (
        SELECT mapping_no, ref_to_stg AS source_nm FROM numbered
        WHERE regexp_matches(ref_to_stg, '^ *stg')
        UNION
        SELECT mapping_no, {member("tbl_nm")} FROM {sql.unnest_with_position("numbered", _ROUTES)}
        WHERE regexp_matches(ref_to_stg, '^ *[[]'))
    SELECT source_nm, count(DISTINCT id) AS match_qty, if(match_qty = 1, min(id), NULL) AS src_stm_id,
           count(DISTINCT mapping_no) AS mapping_qty
    FROM used LEFT JOIN {_REGISTERED_TABLES} USING (source_nm)
    WHERE source_nm IS NOT NULL GROUP BY source_nm"""

ATTACH_SOURCE_ID = f"""
    SELECT schema_stg, table_name_stg, src_stm_id,
           if(count(DISTINCT id) = 1, min(id), NULL) AS registry_id,
           CASE WHEN count(id) = 0 THEN 'unregistered' WHEN count(DISTINCT id) > 1 THEN 'ambiguous'
                WHEN min(id) = src_stm_id THEN 'ok' ELSE 'differs' END AS outcome
    FROM {_MAPPINGS} LEFT JOIN {_REGISTERED_TABLES} ON schema_nm = schema_stg AND table_nm = table_name_stg
    GROUP BY schema_stg, table_name_stg, src_stm_id"""

_TARGETS = f"""(
    SELECT {_TARGET_KEY}, 'rdv.h_' || trim(table_name_rdv, ' ')[3:4] AS hub_nm,
           string_agg(DISTINCT column_name_stg, ',' ORDER BY column_name_stg) AS key_columns,
           bool_or(is_keyed) AS is_keyed
    FROM (SELECT *, {_HAS_GK_PK} AS is_keyed FROM {_MAPPINGS})
    WHERE contains(key_type_src, 'PK') AND NOT starts_with(trim(table_name_rdv, ' '), 'l_')
      AND src_stm_id IS NOT NULL AND schema_rdv IS NOT NULL AND column_name_stg IS NOT NULL
    GROUP BY {_TARGET_KEY})"""

_DISTINCT_RULES = (
    f"(SELECT DISTINCT {_TARGET_KEY}, where_json, true AS is_rule FROM {_RULES})"
)

OWN_KEY_TARGETS = f"""
    SELECT {_TARGET_KEY}, hub_nm, key_columns, count(is_rule) AS rule_qty
    FROM {_TARGETS} LEFT JOIN {_DISTINCT_RULES} USING ({_TARGET_KEY})
    WHERE is_keyed GROUP BY ALL"""

ORDERED_KEY_COLUMNS = f"SELECT {_TARGET_KEY}, key_columns FROM {_TARGETS}"

TARGETS_WITH_RULES = f"""
    SELECT {_TARGET_KEY}, hub_nm, where_json FROM {_TARGETS} JOIN {_DISTINCT_RULES} USING ({_TARGET_KEY})"""

_TERMS = sql.json_objects("where_json")
_TERM_FIELDS = f"""
    {json_integer_field("grp", "INTEGER")} AS grp, {json_integer_field("num", "INTEGER")} AS num,
    {member("predicate")} AS predicate, {json_integer_field("where_type", "INTEGER")} AS where_type,
    {each("fld_nm, func_nm, equal_type, val", member("{0}") + " AS {0}")}"""

JSON_RECORDS = f"""
    SELECT src_stm_id, table_name_rdv, pos, {_TERM_FIELDS}
    FROM {sql.unnest_with_position("prm_s2t_rdv_rule", _TERMS)}
    UNION ALL BY NAME
    SELECT src_stm_id, table_name_rdv, where_json AS rejected_text FROM prm_s2t_rdv_rule
    WHERE where_json <> '' AND ({_TERMS}) IS NULL"""

RULE_CONDITIONS = f"""
    WITH
    terms AS (
        SELECT where_json, {_TERM_FIELDS}
        FROM {sql.unnest_with_position("(SELECT DISTINCT where_json FROM prm_s2t_rdv_rule)", _TERMS)}),
    spelled AS (
        SELECT *, printf('%s %s%s %s %s%s', predicate, if(num = 1, '(', ''),
                         CASE where_type WHEN 1 THEN fld_nm WHEN 2 THEN func_nm END, equal_type, val,
                         if(num = max(num) OVER (PARTITION BY where_json, grp), ')', '')) AS text
        FROM terms),
    whole AS (
        SELECT where_json, '1=1 ' || string_agg(text, ' ' ORDER BY grp, num) AS text FROM spelled
        GROUP BY where_json
        HAVING least(count(spelled.text), count(grp), count(num), count(DISTINCT (grp, num))) = count(*))
    SELECT src_stm_id, table_name_rdv, where_json,
           CASE WHEN coalesce(where_json, '') = '' OR len({_TERMS}) = 0 THEN 'empty'
                WHEN text IS NULL THEN 'malformed' ELSE 'ok' END AS outcome,
           if(outcome = 'empty', '1=1', text) AS condition_text
    FROM (SELECT DISTINCT src_stm_id, table_name_rdv, where_json FROM prm_s2t_rdv_rule)
    LEFT JOIN whole USING (where_json)"""
