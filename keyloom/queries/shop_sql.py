"""DuckDB SQL fragments and builders shared by the queries."""

LOAD_DAY = "DATE '2024-03-10'"
LOAD_TS = "TIMESTAMP '2024-03-10 12:00:00'"
ATTRIBUTES = "name, age, gender, segment, branch_cd, address"
TEXT_DATES = (
    "* REPLACE (CAST(eff_dt AS VARCHAR) AS eff_dt, CAST(end_dt AS VARCHAR) AS end_dt)"
)

LINE_KEY = """
    CASE WHEN line_no IS NULL AND order_id IS NULL AND store_cd IS NULL THEN '-1'
         ELSE concat(line_no, '||', order_id, '||', store_cd) END"""


def valid_on(as_of_date: str = LOAD_DAY) -> str:
    """Build a predicate that checks whether a row version is valid on the given date."""
    return f"(coalesce(eff_dt <= {as_of_date}, true) AND coalesce(end_dt >= {as_of_date}, true))"


def current_versions(table_name: str) -> str:
    """Build a subquery selecting the row versions that are valid on the load date."""
    return f"(SELECT * FROM {table_name} WHERE {valid_on()})"


def latest_session(table_name: str) -> str:
    """Build a subquery selecting the table's latest session."""
    return (
        f"(SELECT * FROM {table_name} WHERE ssn = (SELECT max(ssn) FROM {table_name}))"
    )


def business_key(column: str) -> str:
    """Build a column's business key expression, mapping null to '-1'."""
    return f"coalesce(CAST({column} AS VARCHAR), '-1')"


def derived_gk(key_expr: str) -> str:
    """Build an expression that hashes a business key into a surrogate key."""
    return f"CAST(CAST(md5({key_expr}) AS UUID) AS VARCHAR)"


def each(columns: str, template: str, separator: str = ", ") -> str:
    """Format the template with each comma-separated column name and join the results."""
    return separator.join(template.format(name.strip()) for name in columns.split(","))


def json_array_at(json_expr: str, path: str = "$") -> str:
    """Build an expression that extracts the JSON array at a path as a list, or null if there is none."""
    document = f"(CASE WHEN json_valid({json_expr}) THEN {json_expr} END)"
    return f"""CASE WHEN json_type({document}, '{path}') = 'ARRAY'
                    THEN json_extract({document}, '{path}[*]') END"""


def json_objects(json_expr: str) -> str:
    """Build an expression that parses a JSON array of objects into a list, or null for any other input."""
    elements = json_array_at(json_expr)
    non_objects = (
        f"list_filter({elements}, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')"
    )
    return f"CASE WHEN len({non_objects}) = 0 THEN {elements} END"


def unnest_with_position(relation: str, list_expr: str) -> str:
    """Build a subquery that unnests a list into one row per ``element``, with its 1-based position ``pos``."""
    return f"""(
        SELECT * EXCLUDE (elements), unnest(elements) AS element,
               CAST(generate_subscripts(elements, 1) AS INTEGER) AS pos
        FROM (SELECT *, {list_expr} AS elements FROM {relation}))"""


def member(field_name: str) -> str:
    """Build an expression that extracts a JSON field from ``element`` as a string."""
    return f"json_extract_string(element, '$.{field_name}')"


def json_integer_field(field_name: str, sql_type: str) -> str:
    """Build an expression that extracts a quoted or unquoted integer from ``element``, or null if invalid."""
    field_expr = member(field_name)
    return f"CASE WHEN regexp_full_match({field_expr}, '-?[0-9]+') THEN try_cast({field_expr} AS {sql_type}) END"


def request_pairs(relation: str) -> str:
    """Build a subquery that flattens request properties into key-value pairs."""
    unnested_sql = unnest_with_position(
        relation, json_array_at("properties", "$.valueList")
    )
    return f"""(
        SELECT * EXCLUDE (element), {member("key")} AS jkey, {member("value")} AS jvalue
        FROM {unnested_sql})"""


def absent_from_hubs(incoming_keys_sql: str) -> str:
    """Build a query selecting the distinct incoming keys that are missing from ``hub_keys``."""
    return f"""
        SELECT hub_nm, src_stm_id, bk, gk FROM ({incoming_keys_sql})
        EXCEPT SELECT hub_nm, src_stm_id, bk, gk FROM hub_keys"""


def offers(relation: str, *feeds: tuple[str, int, str, str]) -> str:
    """Build a query extracting hub keys for each (hub, source ID, business key, surrogate key) feed."""
    return " UNION ALL ".join(
        f"""SELECT '{hub_name}' AS hub_nm, CAST({source_id} AS BIGINT) AS src_stm_id,
                   {bk} AS bk, {gk} AS gk, ssn FROM {relation}"""
        for hub_name, source_id, bk, gk in feeds
    )


BUYERS = ("rdv.h_pe", 201, business_key("person_id"), "gk_person_id")
PRODUCTS = ("rdv.h_pr", 102, business_key("sku"), "gk_sku")
ORDER_DATES = ("rdv.h_ca", 104, business_key("order_dt"), "gk_order_dt")
LINES = ("rdv.h_ol", 101, LINE_KEY, "gk_pk")

PAIRS = request_pairs("request_history")
DEDUPLICATED_PAIRS = request_pairs("(SELECT DISTINCT * FROM request_history)")
