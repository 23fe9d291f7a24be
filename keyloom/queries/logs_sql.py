"""DuckDB SQL equivalents of the step log reports."""

from keyloom.queries import shop_sql as sql
from keyloom.queries.shop_sql import json_integer_field, member

_HAS_FINISHED = "count(end_dttm) FILTER (step_nm = 'finish') > 0"

FLATTEN_RUN_LOG = f"""
    SELECT log_id, pos, {json_integer_field("step", "INTEGER")} AS step, {member("descr")} AS descr,
           {json_integer_field("log_tp", "SMALLINT")} AS log_tp,
           {json_integer_field("ins_qty", "BIGINT")} AS ins_qty, {member("err")} AS err
    FROM {sql.unnest_with_position("log_dwh", sql.json_objects("ret_json"))}"""

_SUM_TEMPLATE = "CAST(coalesce(sum({0}), 0) AS BIGINT) AS {0}"

JOB_RUN_SUMMARY = f"""
    SELECT job_id, last(job_nm ORDER BY log_id) AS job_nm, last(job_prm ORDER BY log_id) AS job_prm,
           count(*) AS step_qty, min(start_dttm) AS start_dttm, max(end_dttm) AS end_dttm,
           {sql.each("ins_qty, upd_qty, del_qty, rej_qty", _SUM_TEMPLATE)},
           CASE WHEN bool_or(log_tp = 3) THEN 'failed' WHEN NOT {_HAS_FINISHED} THEN 'unfinished'
                WHEN bool_or(log_tp = 2) THEN 'warning' ELSE 'ok' END AS outcome
    FROM (SELECT * FROM log_dwh WHERE job_id IS NOT NULL
          QUALIFY log_id = max(log_id) OVER (PARTITION BY job_id, step_id))
    GROUP BY job_id"""

LOAD_RESTART_STATUS = f"""
    WITH
    runs AS (
        SELECT job_nm, job_prm, job_id, min(start_dttm) AS started,
               {_HAS_FINISHED} AND count(*) FILTER (log_tp = 3) = 0 AS succeeded
        FROM log_dwh WHERE job_nm IS NOT NULL AND job_prm IS NOT NULL AND job_id IS NOT NULL
        GROUP BY ALL HAVING started IS NOT NULL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY job_nm, job_prm ORDER BY started, job_id) AS run_no
        FROM runs)
    SELECT job_nm, job_prm, last(job_id ORDER BY run_no) AS last_job_id,
           max(started) FILTER (succeeded) AS last_success_dttm,
           count(*) - coalesce(max(run_no) FILTER (succeeded), 0) AS failed_qty,
           failed_qty > 0 AS needs_restart
    FROM numbered GROUP BY job_nm, job_prm"""
