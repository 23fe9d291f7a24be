"""DuckDB reference SQL for the history queries."""

from keyloom.queries import shop_sql as sql
from keyloom.queries.shop_sql import ATTRIBUTES, LOAD_DAY, TEXT_DATES, each, valid_on

_CHANGED_COLUMNS = each(
    ATTRIBUTES, "if(bool_or(v.{0} IS DISTINCT FROM p.{0}), '{0}', NULL)"
)

_MERGE_CTES = f"""
    WITH
    snapshot AS (SELECT * FROM {sql.latest_session("sdv_crm_persons")} WHERE person_id IS NOT NULL),
    pending AS (
        SELECT * FROM snapshot WHERE apply_f = 0
        QUALIFY row_no = max(row_no) OVER (PARTITION BY person_id)),
    valid AS {sql.current_versions("person_hist")},
    compared AS (
        SELECT person_id, nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
        FROM valid v JOIN pending p USING (person_id) GROUP BY person_id),
    changes AS (
        SELECT person_id,
               CASE WHEN person_id NOT IN (SELECT person_id FROM snapshot) THEN 'missing'
                    WHEN person_id NOT IN (SELECT person_id FROM pending) THEN 'skipped'
                    WHEN person_id NOT IN (SELECT person_id FROM valid) THEN 'new'
                    WHEN changed_columns IS NOT NULL THEN 'changed'
                    ELSE 'unchanged' END AS change_tp,
               changed_columns
        FROM (SELECT person_id FROM snapshot UNION SELECT person_id FROM valid)
        LEFT JOIN compared USING (person_id)),
    opened AS (
        SELECT person_id, {ATTRIBUTES}, {LOAD_DAY} AS eff_dt, DATE '9999-12-31' AS end_dt, change_tp
        FROM pending JOIN changes USING (person_id) WHERE change_tp IN ('new', 'changed')),
    ended AS (
        SELECT person_id, {ATTRIBUTES}, eff_dt, {LOAD_DAY} - 1 AS end_dt, change_tp
        FROM valid JOIN changes USING (person_id) WHERE change_tp IN ('missing', 'changed')),
    written AS (SELECT * FROM opened UNION ALL SELECT * FROM ended)"""

_WRITTEN_VERSIONS = f"{_MERGE_CTES} SELECT * EXCLUDE (change_tp) FROM (SELECT {TEXT_DATES} FROM written)"

SCD2_CLASSIFY_CHANGES = f"{_MERGE_CTES} SELECT * FROM changes"

SCD2_INSERT_NEW = f"{_WRITTEN_VERSIONS} WHERE change_tp = 'new'"

SCD2_VERSION_CHANGED = f"{_WRITTEN_VERSIONS} WHERE change_tp = 'changed'"

SCD2_CLOSE_MISSING = f"{_WRITTEN_VERSIONS} WHERE change_tp = 'missing'"

MISSING_KEYS = (
    f"{_MERGE_CTES} SELECT {TEXT_DATES} FROM valid ANTI JOIN snapshot USING (person_id)"
)

CHANGE_COUNTS = f"""{_MERGE_CTES}
    SELECT (SELECT count(*) FROM opened WHERE change_tp = 'new') AS ins_qty,
           (SELECT count(*) FROM opened WHERE change_tp = 'changed') AS upd_qty,
           (SELECT count(*) FROM ended WHERE change_tp = 'missing') AS del_qty"""

SCD2_MERGE = f"""{_MERGE_CTES},
    merged AS (
        SELECT * FROM person_hist
        WHERE NOT ({valid_on()} AND person_id IN (SELECT person_id FROM ended))
        UNION ALL SELECT * EXCLUDE (change_tp) FROM written)
    SELECT {TEXT_DATES} FROM merged
    WHERE EXISTS (SELECT 1 FROM snapshot) AND (eff_dt > end_dt) IS NOT TRUE
    UNION ALL
    SELECT {TEXT_DATES} FROM person_hist WHERE NOT EXISTS (SELECT 1 FROM snapshot)"""

PURGE_INVERTED = (
    f"SELECT {TEXT_DATES} FROM person_hist h WHERE (h.eff_dt > h.end_dt) IS NOT TRUE"
)

SCD2_BUILD_HISTORY = f"""
    WITH
    days AS (
        SELECT act_dt, row_number() OVER (ORDER BY act_dt) AS day_no,
               coalesce(lead(act_dt) OVER (ORDER BY act_dt) - 1, DATE '9999-12-31') AS last_day
        FROM (SELECT DISTINCT act_dt FROM sdv_crm_persons)),
    seen AS (
        SELECT * FROM sdv_crm_persons JOIN days USING (act_dt) WHERE person_id IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY person_id, act_dt)),
    runs AS (
        SELECT *, day_no - row_number() OVER (PARTITION BY person_id, {ATTRIBUTES} ORDER BY act_dt)
                  AS run
        FROM seen)
    SELECT person_id, {ATTRIBUTES}, CAST(min(act_dt) AS VARCHAR) AS eff_dt,
           CAST(max(last_day) AS VARCHAR) AS end_dt
    FROM runs GROUP BY person_id, {ATTRIBUTES}, run"""

_BOUNDED_HISTORY = """(
    SELECT * REPLACE (coalesce(eff_dt, DATE '1900-01-01') AS eff_dt,
                      coalesce(end_dt, DATE '9999-12-31') AS end_dt)
    FROM person_hist)"""

_PRECEDING_WINDOW = (
    "ORDER BY eff_dt, end_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

SCD2_COMPACT_VERSIONS = f"""
    WITH
    flagged AS (
        SELECT *, eff_dt - max(end_dt) OVER (PARTITION BY person_id, {ATTRIBUTES} {_PRECEDING_WINDOW}) > 1
                  AS after_gap
        FROM {_BOUNDED_HISTORY} WHERE eff_dt <= end_dt),
    islands AS (
        SELECT *, count(*) FILTER (after_gap)
                  OVER (PARTITION BY person_id, {ATTRIBUTES} ORDER BY eff_dt) AS island
        FROM flagged)
    SELECT person_id, {ATTRIBUTES}, CAST(min(eff_dt) AS VARCHAR) AS eff_dt,
           CAST(max(end_dt) AS VARCHAR) AS end_dt, count(*) AS version_qty
    FROM islands GROUP BY person_id, {ATTRIBUTES}, island"""

SCD2_INTERVAL_CHECK = f"""
    SELECT person_id, count(*) AS version_qty, count(*) FILTER (eff_dt > end_dt) AS inverted_qty,
           count(*) FILTER (step <= 0) AS overlap_qty, count(*) FILTER (step > 1) AS gap_qty,
           CAST(coalesce(sum(step - 1) FILTER (step > 1), 0) AS BIGINT) AS gap_days
    FROM (SELECT *, if(eff_dt > end_dt, NULL,
                       eff_dt - max(end_dt) OVER (PARTITION BY person_id, eff_dt > end_dt {_PRECEDING_WINDOW}))
                    AS step
          FROM {_BOUNDED_HISTORY})
    GROUP BY person_id HAVING inverted_qty + overlap_qty + gap_qty > 0"""

SCD2_AS_OF = " UNION ALL ".join(
    f"SELECT {day} AS as_of_dt, {TEXT_DATES} FROM (SELECT * FROM person_hist WHERE {valid_on(day)})"
    for day in ("DATE '2023-06-30'", "DATE '2023-12-31'", LOAD_DAY)
)

SCD2_DIFF_DAYS = f"""
    WITH
    earlier AS (SELECT person_id, {ATTRIBUTES} FROM person_hist WHERE {valid_on("DATE '2023-12-31'")}),
    later AS (SELECT person_id, {ATTRIBUTES} FROM person_hist WHERE {valid_on()})
    SELECT *, 'before' AS side,
           if(person_id IN (SELECT person_id FROM later), 'changed', 'gone') AS change_tp
    FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
    UNION ALL
    SELECT *, 'after', if(person_id IN (SELECT person_id FROM earlier), 'changed', 'new')
    FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)"""

SCD2_DAILY_COUNTS = f"""
    SELECT as_of_dt, segment, count(DISTINCT person_id) AS person_qty
    FROM (SELECT *, DATE '2023-03-11' + CAST(unnest(range(366)) AS INTEGER) AS as_of_dt
          FROM person_hist)
    WHERE {valid_on("as_of_dt")} GROUP BY ALL"""

SCD2_REMOVE_OVERLAPS = f"""
    WITH
    proper AS (SELECT * FROM {_BOUNDED_HISTORY} WHERE eff_dt <= end_dt),
    turns AS (SELECT person_id, eff_dt AS turn FROM proper UNION SELECT person_id, end_dt + 1 FROM proper),
    picks AS (
        SELECT t.person_id, turn, {ATTRIBUTES}, eff_dt IS NOT NULL AS found
        FROM turns t LEFT JOIN proper p ON p.person_id = t.person_id AND turn BETWEEN eff_dt AND end_dt
        QUALIFY 1 = row_number() OVER (PARTITION BY t.person_id, turn ORDER BY eff_dt DESC, {ATTRIBUTES})),
    changes AS (
        SELECT *, struct_pack(found, {ATTRIBUTES}) AS state FROM picks
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY person_id ORDER BY turn))
    SELECT person_id, {ATTRIBUTES}, CAST(turn AS VARCHAR) AS eff_dt,
           CAST(lead(turn) OVER (PARTITION BY person_id ORDER BY turn) - 1 AS VARCHAR) AS end_dt
    FROM changes QUALIFY found AND end_dt IS NOT NULL"""

POINT_IN_TIME_JOIN = f"""
    WITH chosen AS (
        SELECT person_id, order_dt, segment, branch_cd, true AS found
        FROM (SELECT DISTINCT person_id, order_dt FROM sdv_shop_order_lines)
        JOIN person_hist USING (person_id)
        WHERE order_dt IS NOT NULL AND {valid_on("order_dt")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY person_id, order_dt
            ORDER BY eff_dt DESC NULLS LAST, segment NULLS LAST, branch_cd NULLS LAST))
    SELECT order_id, line_no, ssn, person_id, order_dt, found IS NOT NULL AS has_version,
           segment, branch_cd
    FROM sdv_shop_order_lines LEFT JOIN chosen USING (person_id, order_dt)"""

ORDER_LINE_VERSIONS = f"""
    WITH
    hashed AS (
        SELECT {sql.LINE_KEY} AS bk, ssn, dml_dttm,
               md5(concat({each("status, qty, amount", sql.business_key("{0}"))})) AS hash_diff
        FROM sdv_shop_order_lines),
    per_session AS (
        SELECT bk, ssn, last(hash_diff ORDER BY dml_dttm NULLS FIRST, hash_diff) AS hash_diff
        FROM hashed GROUP BY ALL),
    changed AS (
        SELECT * FROM per_session
        QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY bk ORDER BY ssn))
    SELECT bk, ssn AS from_ssn, lead(ssn) OVER (PARTITION BY bk ORDER BY ssn) - 1 AS to_ssn, hash_diff
    FROM changed"""
