"""DuckDB reference SQL for the graph queries."""

from keyloom.queries import shop_sql as sql

# Breadth-first search from every source node: each iteration keeps only unvisited (seed, node) pairs.
_PATHS_CTE = """
    paths(seed, node, hops) USING KEY (seed, node) AS (
        SELECT DISTINCT src, src, 0 FROM edges
        UNION ALL
        SELECT DISTINCT p.seed, e.dst, p.hops + 1
        FROM paths p JOIN edges e ON e.src = p.node
        ANTI JOIN recurring.paths met ON met.seed = p.seed AND met.node = e.dst)"""

_MEMBERSHIPS_CTE = "edges AS (SELECT member AS src, roleid AS dst FROM role_members)"

_REFERENCES_CTE = f"""
    mapped AS (
        SELECT DISTINCT schema_stg || '.' || table_name_stg AS src, ref_to_stg
        FROM {sql.current_versions("prm_s2t_rdv")} WHERE src IS NOT NULL),
    edges AS MATERIALIZED (
        SELECT * FROM (
            SELECT src, trim(ref_to_stg, ' ') AS dst FROM mapped WHERE starts_with(dst, 'stg')
            UNION
            SELECT src, {sql.member("tbl_nm")}
            FROM {sql.unnest_with_position("mapped", sql.json_objects("ref_to_stg"))}
            WHERE starts_with(trim(ref_to_stg, ' '), '['))
        WHERE src <> dst)"""

REACHABLE = f"WITH RECURSIVE {_MEMBERSHIPS_CTE}, {_PATHS_CTE} SELECT * FROM paths"

HUB_OWNER_CHECK = f"""
    WITH RECURSIVE {_MEMBERSHIPS_CTE}, {_PATHS_CTE},
    owners AS (SELECT DISTINCT roleid FROM role_members WHERE starts_with(rolname, 'rdv_owner'))
    SELECT seed AS member, count(roleid) > 0 AS is_owner, count(roleid) AS owner_qty,
           min(hops) FILTER (roleid IS NOT NULL) AS hops
    FROM paths LEFT JOIN owners ON roleid = node GROUP BY seed"""

SOURCE_PATHS = """
    WITH RECURSIVE rooted AS (
        SELECT src_stm_id, src_stm_id AS root_id, 0 AS depth, coalesce(nm, '') AS nm_path
        FROM prm_src_stm WHERE prn_src_stm_id IS NULL
        UNION ALL
        SELECT child.src_stm_id, root_id, depth + 1, concat(nm_path, '/', nm)
        FROM rooted JOIN prm_src_stm child ON child.prn_src_stm_id = rooted.src_stm_id)
    SELECT src_stm_id, root_id, depth, nm_path FROM prm_src_stm LEFT JOIN rooted USING (src_stm_id)"""

SOURCE_IMPACT = f"""
    WITH RECURSIVE {_REFERENCES_CTE}, {_PATHS_CTE}
    SELECT node AS source_nm, seed AS dependent_nm, hops FROM paths WHERE seed <> node"""

SOURCE_LOAD_ORDER = f"""
    WITH RECURSIVE {_REFERENCES_CTE}, {_PATHS_CTE},
    names AS (SELECT src AS name FROM mapped UNION SELECT dst FROM edges),
    on_cycle AS (SELECT src FROM edges JOIN paths ON seed = dst AND node = src),
    circular AS MATERIALIZED (SELECT seed FROM paths WHERE node IN (SELECT src FROM on_cycle)),
    chains AS (
        SELECT name, 0 AS steps FROM names WHERE name NOT IN (SELECT src FROM edges)
        UNION
        SELECT src, steps + 1 FROM chains JOIN edges ON dst = name
        WHERE src NOT IN (SELECT seed FROM circular))
    SELECT name AS source_nm, max(steps) AS wave FROM names LEFT JOIN chains USING (name)
    GROUP BY name"""
