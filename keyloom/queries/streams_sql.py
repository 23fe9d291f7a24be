"""DuckDB SQL for the expected results of the streaming queries after all input is processed."""

from keyloom.queries import shop_sql as sql
from keyloom.queries.shop_sql import ATTRIBUTES, DEDUPLICATED_PAIRS

STREAM_LOAD_HUBS = sql.absent_from_hubs(
    sql.offers("sdv_shop_order_lines", sql.BUYERS, sql.PRODUCTS, sql.LINES)
)

STREAM_SCD2 = f"""
    WITH
    observed AS (
        SELECT *, struct_pack({ATTRIBUTES}) AS state FROM sdv_crm_persons WHERE person_id IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY person_id, act_dt)),
    changed AS (
        SELECT * FROM observed
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY person_id ORDER BY act_dt))
    SELECT person_id, {ATTRIBUTES}, CAST(act_dt AS VARCHAR) AS eff_dt,
           coalesce(CAST(lead(act_dt) OVER (PARTITION BY person_id ORDER BY act_dt) - 1 AS VARCHAR),
                    '9999-12-31') AS end_dt
    FROM changed"""

STREAM_FLATTEN_KV = f"SELECT request_history_gid, pos, object_ref_id, jkey, jvalue FROM {DEDUPLICATED_PAIRS}"

STREAM_KV_LATEST = f"""
    SELECT object_ref_id, jkey, jvalue, request_history_gid, req_dttm FROM {DEDUPLICATED_PAIRS}
    WHERE object_ref_id IS NOT NULL AND jkey IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY object_ref_id, jkey
        ORDER BY req_dttm DESC NULLS LAST, request_history_gid DESC, pos DESC)"""

STREAM_LOG_WINDOWS = """
    SELECT date_trunc('hour', start_dttm) AS hour_dttm, job_nm, count(*) AS step_qty,
           count(*) FILTER (log_tp = 2) AS warning_qty, count(*) FILTER (log_tp = 3) AS error_qty,
           CAST(coalesce(sum(ins_qty), 0) AS BIGINT) AS ins_qty
    FROM log_dwh WHERE start_dttm IS NOT NULL GROUP BY ALL"""
