"""DuckDB reference SQL for the hub checks."""

from keyloom.queries import shop_sql as sql

_CANDIDATE_KEYS = sql.offers("sdv_shop_order_lines", sql.BUYERS, sql.PRODUCTS)

HUB_KEY_COLLISIONS = f"""
    SELECT hub_nm, gk, h.bk, o.bk AS new_bk,
           if(hub_nm = 'rdv.h_pe', 'person_id', 'sku') AS s2t_col_nm,
           src_stm_id AS hub_src_stm_id, min(upd_dttm) AS upd_dttm
    FROM (SELECT DISTINCT * EXCLUDE (ssn) FROM ({_CANDIDATE_KEYS})) o
    JOIN hub_keys h USING (hub_nm, src_stm_id, gk)
    WHERE h.bk <> o.bk
    GROUP BY ALL"""

HUB_SPLIT_KEYS = """
    SELECT hub_nm, src_stm_id, bk, count(DISTINCT gk) AS gk_qty,
           first(gk ORDER BY upd_dttm, gk) AS first_gk, last(gk ORDER BY upd_dttm, gk) AS last_gk
    FROM hub_keys WHERE gk IS NOT NULL
    GROUP BY ALL HAVING gk_qty > 1"""

HUB_SAME_AS_GROUPS = """
    WITH RECURSIVE
    links AS (
        SELECT DISTINCT hub_nm, src_stm_id, a.bk, b.bk AS other
        FROM hub_keys a JOIN hub_keys b USING (hub_nm, src_stm_id, gk)),
    tied AS (
        SELECT * FROM links
        UNION
        SELECT t.hub_nm, t.src_stm_id, t.bk, l.other
        FROM tied t JOIN links l
          ON l.hub_nm = t.hub_nm AND l.src_stm_id = t.src_stm_id AND l.bk = t.other)
    SELECT hub_nm, src_stm_id, bk, min(other) AS group_bk, count(*) AS group_size
    FROM tied GROUP BY ALL HAVING group_size > 1"""

HUB_DEDUPLICATE = """
    SELECT hub_nm, src_stm_id, bk, gk, min(upd_dttm) AS upd_dttm, count(*) - 1 AS removed_qty
    FROM hub_keys GROUP BY ALL"""

HUB_GROWTH = f"""
    SELECT *, CAST(sum(new_qty) OVER (PARTITION BY hub_nm, src_stm_id ORDER BY load_dt) AS BIGINT)
              AS total_qty
    FROM (SELECT hub_nm, src_stm_id, CAST(upd_dttm AS DATE) AS load_dt, count(*) AS new_qty,
                 count(*) - count(gk) AS no_gk_qty
          FROM ({HUB_DEDUPLICATE}) GROUP BY ALL)"""

RECONCILE_SESSIONS = f"""
    SELECT ssn, hub_nm, count(DISTINCT (bk, gk)) AS key_qty,
           count(DISTINCT (bk, gk)) FILTER (NOT is_known) AS missing_key_qty,
           count(*) FILTER (NOT is_known) AS missing_row_qty
    FROM (SELECT *, EXISTS (
                     SELECT 1 FROM hub_keys h
                     WHERE h.hub_nm = o.hub_nm AND h.src_stm_id = o.src_stm_id AND h.bk = o.bk
                       AND h.gk IS NOT DISTINCT FROM o.gk) AS is_known
          FROM ({_CANDIDATE_KEYS}) o)
    GROUP BY ALL"""

ATTACH_HUB_KEYS = f"""
    SELECT order_id, line_no, ssn, bk, hub_gk,
           CASE WHEN hub_gk IS NULL THEN 'unknown' WHEN gk_person_id IS NULL THEN 'filled'
                WHEN gk_person_id = hub_gk THEN 'same' ELSE 'differs' END AS outcome
    FROM (SELECT *, {sql.business_key("person_id")} AS bk FROM sdv_shop_order_lines)
    LEFT JOIN (SELECT bk, first(gk ORDER BY upd_dttm, gk) AS hub_gk FROM hub_keys
               WHERE hub_nm = 'rdv.h_pe' AND src_stm_id = 201 AND gk IS NOT NULL GROUP BY bk)
    USING (bk)"""

AMBIGUOUS_COMPOSITE_KEYS = f"""
    SELECT {sql.LINE_KEY} AS bk, count(DISTINCT (line_no, order_id, store_cd)) AS variant_qty,
           count(*) AS row_qty, count(DISTINCT gk_pk) AS gk_qty
    FROM sdv_shop_order_lines GROUP BY bk HAVING variant_qty > 1"""
