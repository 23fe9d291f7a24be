"""Declared schemas of the warehouse's tables."""

HUB_KEYS_SCHEMA = (
    "bk string, gk string, src_stm_id bigint, upd_dttm timestamp_ntz, hub_nm string"
)

SOURCE_REGISTRY_SCHEMA = """
    src_stm_id bigint, prn_src_stm_id bigint, nm string, load_mode int, eff_dt date, end_dt date"""

_MAPPING_FIELDS = """
    schema_stg string, table_name_stg string, table_comment_stg string, column_name_stg string,
    column_comment_stg string, datatype_stg string, algorithm string, schema_rdv string,
    table_name_rdv string, column_name_rdv string, column_comment_rdv string, datatype_rdv string,
    key_type_src string, ref_to_hub string, ref_to_stg string"""

MAPPINGS_SCHEMA = f"""{_MAPPING_FIELDS}, src_stm_id bigint, eff_dt date, end_dt date,
    datatype_stg_transform string, upd_user string, table_comment_rdv string"""

MAPPING_STAGING_SCHEMA = f"""row_no bigint, {_MAPPING_FIELDS},
    datatype_stg_transform string, upd_user string, table_comment_rdv string, apply_f int"""

RULES_SCHEMA = """
    schema_stg string, table_name_stg string, schema_rdv string, table_name_rdv string,
    where_json string, src_stm_id bigint, eff_dt date, end_dt date, is_distinct int,
    upd_user string, stm_ext_upload string"""

COLUMN_CATALOG_SCHEMA = (
    "table_schema string, table_name string, column_name string, data_type string"
)

KEY_REPAIRS_SCHEMA = """
    hub_nm string, src_stm_id bigint, bk string, gk string, reason string, kept_gk string, new_gk string"""

STEP_LOG_SCHEMA = """
    log_id bigint, job_id string, job_nm string, job_prm string, step_id string, step_nm string,
    step_prm string, descr string, start_dttm timestamp_ntz, end_dttm timestamp_ntz,
    ins_qty bigint, upd_qty bigint, del_qty bigint, rej_qty bigint, err string, log_tp smallint,
    debug_lvl smallint, ret_json string, env_nm string, env_runtime string"""

LOAD_CONTROL_SCHEMA = "src_stm_id bigint, last_ssn bigint, updated_dttm timestamp_ntz"

ROLE_MEMBERS_SCHEMA = "member bigint, roleid bigint, rolname string"

ORDER_LINES_SCHEMA = """
    order_id bigint, line_no int, store_cd string, person_id bigint, sku string, doc_tp string,
    doc_ref string, channel int, status string, qty int, amount decimal(14,2), order_dt date,
    note string, dml_dttm timestamp_ntz, ssn bigint, gk_pk string, gk_person_id string,
    gk_sku string, gk_doc_ref string, gk_order_dt string, gk_store_cd string"""

_PERSON_FIELDS = """
    person_id bigint, name string, age int, gender int, segment string, branch_cd string,
    address string"""

PERSON_SNAPSHOTS_SCHEMA = f"""row_no bigint, {_PERSON_FIELDS}, manager_id bigint, apply_f int, act_dt date,
    ssn bigint, gk_pk string, gk_manager_id string, gk_branch_cd string"""

PERSON_HISTORY_SCHEMA = f"{_PERSON_FIELDS}, eff_dt date, end_dt date"

REQUESTS_SCHEMA = """
    request_history_gid bigint, object_ref_id bigint, properties string, req_dttm timestamp_ntz"""

SCHEMAS_BY_TABLE = {
    "hub_keys": HUB_KEYS_SCHEMA,
    "prm_src_stm": SOURCE_REGISTRY_SCHEMA,
    "prm_s2t_rdv": MAPPINGS_SCHEMA,
    "stg_s2t_rdv": MAPPING_STAGING_SCHEMA,
    "prm_s2t_rdv_rule": RULES_SCHEMA,
    "column_catalog": COLUMN_CATALOG_SCHEMA,
    "log_dwh": STEP_LOG_SCHEMA,
    "role_members": ROLE_MEMBERS_SCHEMA,
    "sdv_shop_order_lines": ORDER_LINES_SCHEMA,
    "sdv_crm_persons": PERSON_SNAPSHOTS_SCHEMA,
    "person_hist": PERSON_HISTORY_SCHEMA,
    "request_history": REQUESTS_SCHEMA,
}
