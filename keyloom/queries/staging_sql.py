"""DuckDB SQL for the expected results of the staging queries."""

from keyloom.queries import shop_sql as sql

LATEST_SESSION = f"SELECT * FROM {sql.latest_session('sdv_shop_order_lines')}"

SELECT_SESSIONS = "SELECT * FROM sdv_shop_order_lines WHERE ssn IN (9, 17, 24, 99)"

ROUTE_FILTER = """
    SELECT order_id, line_no, ssn, doc_tp, doc_ref FROM sdv_shop_order_lines
    WHERE doc_tp IN ('INV', 'CRN', 'SUB')"""

BUSINESS_KEY = f"""
    SELECT ssn,
           {sql.each("person_id, sku, doc_ref, order_dt, store_cd", sql.business_key("{0}") + " AS bk_{0}")}
    FROM sdv_shop_order_lines"""

COMPOSITE_KEY = f"SELECT order_id, line_no, store_cd, {sql.LINE_KEY} AS bk FROM sdv_shop_order_lines"

GENERATE_SURROGATE_KEYS = f"""
    SELECT ssn, {sql.LINE_KEY} AS bk_pk, {sql.derived_gk("bk_pk")} AS gk_pk,
           {sql.each("person_id, sku, order_dt", sql.derived_gk(sql.business_key("{0}")) + " AS gk_{0}")}
    FROM sdv_shop_order_lines"""

SESSION_SUMMARY = """
    SELECT ssn, count(*) AS row_qty, count(DISTINCT line) AS distinct_row_qty,
           count(DISTINCT order_id) AS order_qty, count(*) - count(gk_pk) AS no_gk_qty,
           max(dml_dttm) AS max_dml_dttm, max(sku) AS max_sku, ssn = max(ssn) OVER () AS is_latest
    FROM sdv_shop_order_lines line GROUP BY ssn"""

MARK_GROUP_END = """
    SELECT person_id, ssn, order_id, line_no,
           lead(1) OVER (PARTITION BY person_id
                         ORDER BY ssn, order_id NULLS FIRST, line_no NULLS FIRST) IS NULL AS is_last
    FROM sdv_shop_order_lines"""

CONCAT_ORDERED = """
    SELECT order_id, ssn, string_agg(sku, ', ' ORDER BY line_no NULLS LAST, sku) AS skus,
           count(sku) AS sku_qty
    FROM sdv_shop_order_lines WHERE order_id IS NOT NULL GROUP BY ALL"""

_NAME_COUNTS = f"""
    SELECT name, CAST(count(*) AS INTEGER) AS rowcount FROM {sql.latest_session("sdv_crm_persons")}"""

FILTERED_COUNTS = f"{_NAME_COUNTS} WHERE age > 50 GROUP BY name"

UNION_COUNTS = f"{FILTERED_COUNTS} UNION {_NAME_COUNTS} WHERE gender = 1 GROUP BY name"

APPLY_DIALECT_RULES = """
    SELECT rule_no, order_id, line_no, store_cd, ssn
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS rule_no FROM sdv_shop_order_lines)
    WHERE [amount > 1.2, qty IN (2, 3), coalesce(doc_tp, '') = '', regexp_matches(sku, 'X-1[0-9]'),
           channel IN (4, 5), amount BETWEEN 1.50 AND 2.49][rule_no]"""
