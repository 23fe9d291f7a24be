"""DuckDB SQL equivalents of the hub loads. Loads driven by stored rules have no static SQL equivalent."""

from keyloom.queries import shop_sql as sql
from keyloom.queries.shop_sql import (
    BUYERS,
    LINES,
    LOAD_TS,
    PRODUCTS,
    absent_from_hubs,
    offers,
)

_ALL_ORDER_LINES = "sdv_shop_order_lines"
_LATEST_ORDER_LINES = sql.latest_session(_ALL_ORDER_LINES)
_DOCUMENT = (sql.business_key("doc_ref"), "gk_doc_ref")

LOAD_REFERENCE_HUB = f"""
    SELECT bk, gk, src_stm_id, {LOAD_TS} AS upd_dttm
    FROM ({absent_from_hubs(offers(_LATEST_ORDER_LINES, BUYERS))})"""

LOAD_ROUTED_HUBS = absent_from_hubs(
    f"""
    {offers(f"{_LATEST_ORDER_LINES} WHERE doc_tp IN ('INV', 'CRN', 'SUB')", ("rdv.h_dc", 301, *_DOCUMENT))}
    UNION ALL {offers(f"{_LATEST_ORDER_LINES} WHERE doc_tp IN ('CTR', 'SUB')", ("rdv.h_ct", 302, *_DOCUMENT))}
    UNION ALL {offers(f"{_LATEST_ORDER_LINES} WHERE channel IN (4, 5)", ("rdv.h_dc", 401, *_DOCUMENT))}"""
)

LOAD_OWN_HUB = f"""
    WITH sales AS (
        SELECT * FROM {_LATEST_ORDER_LINES}
        WHERE (status = 'PAID' OR (status = 'SHIPPED' AND qty > 0))
          AND (store_cd IS NULL OR NOT starts_with(lower(store_cd), 'test')))
    SELECT bk, gk, src_stm_id, {LOAD_TS} AS upd_dttm
    FROM ({absent_from_hubs(offers("sales", LINES))})"""

LOAD_HUBS_CATCH_UP = f"""
    SELECT hub_nm, src_stm_id, bk, gk, min(ssn) AS ssn
    FROM ({offers(f"{_ALL_ORDER_LINES} WHERE ssn > 24", BUYERS, PRODUCTS)}) o
    WHERE NOT EXISTS (
        SELECT 1 FROM hub_keys h
        WHERE h.hub_nm = o.hub_nm AND h.src_stm_id = o.src_stm_id AND h.bk = o.bk
          AND h.gk IS NOT DISTINCT FROM o.gk)
    GROUP BY ALL"""

LOAD_HUBS_RESTART = f"""
    SELECT hub_nm, src_stm_id, bk, gk, upd_dttm FROM hub_keys
    WHERE hub_nm IN ('rdv.h_pe', 'rdv.h_pr', 'rdv.h_ca')
    UNION ALL
    SELECT *, {LOAD_TS}
    FROM ({absent_from_hubs(offers(_LATEST_ORDER_LINES, BUYERS, PRODUCTS, sql.ORDER_DATES))})"""

_PERSONS = ("rdv.h_pe", 201, sql.business_key("person_id"), "gk_pk")
_MANAGERS = ("rdv.h_pe", 201, sql.business_key("manager_id"), "gk_manager_id")

REBUILD_HUBS = f"""
    SELECT hub_nm, src_stm_id, bk, gk, min(ssn) AS first_ssn
    FROM ({offers(_ALL_ORDER_LINES, BUYERS, PRODUCTS, LINES)}
          UNION ALL {offers("sdv_crm_persons", _PERSONS, _MANAGERS)})
    GROUP BY ALL"""

LOAD_HUB_FROM_REQUESTS = f"""
    SELECT bk, {sql.derived_gk("bk")} AS gk, min(request_history_gid) AS first_request_gid
    FROM (SELECT *, {sql.business_key("jvalue")} AS bk FROM {sql.PAIRS} WHERE jkey = 'person_id')
    WHERE bk NOT IN (SELECT bk FROM hub_keys WHERE hub_nm = 'rdv.h_pe' AND src_stm_id = 201)
    GROUP BY bk"""

APPEND_HUB = f"SELECT *, {LOAD_TS} AS upd_dttm FROM ({absent_from_hubs(offers(_ALL_ORDER_LINES, PRODUCTS))})"

NEW_HUB_KEYS = absent_from_hubs(offers(_LATEST_ORDER_LINES, LINES))

DISTINCT_KEYS = f"SELECT DISTINCT bk, gk FROM ({offers(_ALL_ORDER_LINES, BUYERS)})"

LOAD_LINK = """
    SELECT *, CASE
        WHEN line_gk IS NULL OR person_gk IS NULL THEN 'no_key'
        WHEN NOT EXISTS (FROM hub_keys WHERE hub_nm = 'rdv.h_ol' AND src_stm_id = 101 AND gk = line_gk) THEN 'no_line'
        WHEN NOT EXISTS (FROM hub_keys WHERE hub_nm = 'rdv.h_pe' AND src_stm_id = 201 AND gk = person_gk)
            THEN 'no_person'
        ELSE 'loaded' END AS outcome
    FROM (SELECT gk_pk line_gk, gk_person_id person_gk, min(ssn) first_ssn FROM sdv_shop_order_lines GROUP BY ALL)"""
