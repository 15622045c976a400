"""Access audits: logins, roles, permissions and linked-server mappings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.functions.columns import bool_text
from keel.functions.constants import BUILTIN_USERS
from keel.operators.deltas import previous_captures
from keel.plans.workload import latest_captures
from keel.operators.nearest import rows_near, rows_near_sql
from keel.sources import telemetry as T
from keel.sources.schemas import K, KD

_DATE_TEXT = "yyyy-MM-dd HH:mm:ss"


def login_roles(principals: DataFrame) -> DataFrame:
    """Server logins with type, disabled flag, dates and the sorted list of
    their direct server roles (NULL when they have none)."""
    server = T.server_principals(principals)
    logins = server.where(
        F.col("type").isin("S", "U", "G") & (F.col("principal_id") > 1) & ~F.col("name").startswith("##")
    )
    memberships = logins.select(*K, "principal_id", F.explode("role_ids").alias("role_id"))
    roles = server.select(*K, F.col("principal_id").alias("role_id"), F.col("name").alias("role_name"))
    role_lists = memberships.join(roles, [*K, "role_id"]).groupBy(*K, "principal_id").agg(
        F.array_join(F.array_sort(F.collect_list("role_name")), ", ").alias("server_roles")
    )
    return logins.join(role_lists, [*K, "principal_id"], "left").select(
        *K, "principal_id", F.col("name").alias("login_name"), F.col("type_desc").alias("login_type"),
        "is_disabled",
        F.date_format("create_date", _DATE_TEXT).alias("create_date"),
        F.date_format("modify_date", _DATE_TEXT).alias("modify_date"),
        "server_roles",
    )


def _objects(object_catalog: DataFrame) -> DataFrame:
    return object_catalog.select(
        *KD, F.col("object_id").alias("major_id"), F.col("type_desc").alias("object_type"),
        "schema_name", F.col("name").alias("object_name"),
    )


def object_permissions(principals: DataFrame, object_catalog: DataFrame) -> DataFrame:
    """Explicit permissions on objects of database principals with id > 4;
    objects are matched only for permission class 1."""
    perms = T.principal_permissions(T.database_principals(principals)).where(
        (F.col("principal_id") > 4) & (F.col("class") == 1)
    )
    joined = perms.join(_objects(object_catalog), [*KD, "major_id"])
    return joined.select(
        *KD, "principal_id", "principal_name", F.col("type_desc").alias("principal_type"),
        "permission_name", "state_desc", F.col("major_id").alias("object_id"), "minor_id",
        "object_type", "schema_name", "object_name",
    )


def user_grants(principals: DataFrame, object_catalog: DataFrame) -> DataFrame:
    """Every database user with each permission, state and object; a user
    with no permissions keeps one row with NULL permission fields."""
    users = T.database_principals(principals).where(
        F.col("type").isin("S", "U", "G") & ~F.col("name").isin(*BUILTIN_USERS)
    )
    rows = users.select(
        *KD, "principal_id", F.col("name").alias("user_name"), "type_desc", "create_date", "modify_date",
        F.explode_outer("permissions").alias("p"),
    ).select("*", F.col("p.class").alias("class"), F.col("p.major_id").alias("major_id"),
             F.col("p.permission_name").alias("permission_name"), F.col("p.state_desc").alias("state_desc"))
    objects = _objects(object_catalog).select(*KD, "major_id", "object_name").withColumn("class", F.lit(1))
    joined = rows.join(objects, [*KD, "class", "major_id"], "left")
    return joined.select(
        *KD, "principal_id", "user_name", "type_desc", "create_date", "modify_date",
        "class", "major_id", "permission_name", "state_desc", "object_name",
    )


def linked_servers(server_captures: DataFrame, name: str | None = None) -> DataFrame:
    servers = T.capture_linked_servers(server_captures).where(
        (F.col("server_id") != 0) & F.col("is_linked")
    )
    if name is not None:
        servers = servers.where(F.col("name") == name)
    return servers


def linked_server_logins(server_captures: DataFrame, principals: DataFrame,
                         name: str | None = None) -> DataFrame:
    """Linked servers with their login mappings and local login names; a
    server without mappings keeps one row."""
    servers = linked_servers(server_captures, name)
    counts = servers.groupBy(*K).agg(F.count(F.lit(1)).alias("linked_server_count"))
    logins = servers.select(
        *K, "server_id", F.col("name").alias("linked_server_name"), "product", "provider", "data_source",
        F.explode_outer("logins").alias("l"),
    ).select("*", "l.local_principal_id", "l.uses_self_credential", "l.remote_name").drop("l")
    local = T.server_principals(principals).select(
        *K, F.col("principal_id").alias("local_principal_id"), F.col("name").alias("local_login")
    )
    return logins.join(local, [*K, "local_principal_id"], "left").join(counts, list(K)).select(
        *K, "server_id", "linked_server_name", "product", "provider", "data_source",
        "local_principal_id", "local_login", "uses_self_credential", "remote_name", "linked_server_count",
    )


_OPTIONS = [
    ("data access", "is_data_access_enabled"),
    ("rpc", "is_remote_login_enabled"),
    ("rpc out", "is_rpc_out_enabled"),
    ("collation compatible", "is_collation_compatible"),
    ("use remote collation", "uses_remote_collation"),
    ("lazy schema validation", "lazy_schema_validation"),
    ("remote proc transaction promotion", "is_remote_proc_transaction_promotion_enabled"),
]


def linked_server_options(server_captures: DataFrame, captured_at=None) -> DataFrame:
    """Nine option rows per linked server, from the requested capture or else
    each source server's latest one.  An unknown capture is an error."""
    if captured_at is None:
        caps = latest_captures(server_captures)
    else:
        caps = server_captures.where(F.col("captured_at") == F.lit(captured_at).cast("timestamp_ntz"))
        if caps.isEmpty():
            raise ValueError(f"no capture at {captured_at}")
    servers = linked_servers(caps)
    values = [bool_text(c).alias(label) for label, c in _OPTIONS] + [
        F.col("connect_timeout").cast("string").alias("connect timeout"),
        F.col("query_timeout").cast("string").alias("query timeout"),
    ]
    wide = servers.select(*K, "server_id", F.col("name").alias("linked_server_name"), *values)
    return wide.unpivot(
        [*K, "server_id", "linked_server_name"],
        [label for label, _ in _OPTIONS] + ["connect timeout", "query timeout"],
        "option_name", "option_value",
    )


def mapped_login_permissions(server_captures: DataFrame, principals: DataFrame,
                             object_catalog: DataFrame, db_captures: DataFrame,
                             include_system: bool = False) -> DataFrame:
    """Permissions, in online databases, of database principals named exactly
    like a login mapped to a linked server in the same snapshot."""
    mapped = linked_server_logins(server_captures, principals).where(F.col("local_login").isNotNull()).select(
        *K, F.col("local_login").alias("principal_name")
    ).distinct()
    dbs = rows_near(db_captures.select(*KD, "name", "state_desc"), principals).where(F.col("state_desc") == "ONLINE")
    if not include_system:
        dbs = dbs.where(F.col("database_id") > 4)
    dbs = dbs.select(*KD, F.col("name").alias("database_name"))
    perms = T.principal_permissions(T.database_principals(principals)).where(F.col("minor_id") == 0)
    perms = perms.join(mapped, [*K, "principal_name"], "left_semi").join(dbs, list(KD))
    # Class 1 securables are objects and class 3 schemas; the lookup key
    # carries the class so each permission matches only its own kind.
    objects = object_catalog.select(
        *KD, F.lit(1).alias("class"), F.col("object_id").alias("major_id"), F.col("name").alias("_object_name")
    )
    schemas = object_catalog.select(
        *KD, F.lit(3).alias("class"), F.col("schema_id").alias("major_id"), F.col("schema_name").alias("_schema_name")
    ).distinct()
    with_schema = perms.join(objects, [*KD, "class", "major_id"], "left").join(
        schemas, [*KD, "class", "major_id"], "left"
    )
    return with_schema.select(
        *KD, "database_name", "principal_id", "principal_name", "class", "major_id", "permission_name",
        "state", "state_desc", F.coalesce("_object_name", "_schema_name").alias("securable"),
    )


FULL_CONTROL_ROLES = ("sysadmin", "db_owner")  # of a server and of a database


def _members(name: str, role_ids: dict[int, list[int]], roles: dict[str, int]) -> set[int]:
    """Who is in the role ``name``, directly or through other roles, which may form loops."""
    inside: dict[int, list[int]] = {}
    for member, of in role_ids.items():
        for role in of:
            inside.setdefault(role, []).append(member)
    found, open_roles = set(), [roles[name]] if name in roles else []
    while open_roles:
        new = [m for m in inside.pop(open_roles.pop(), ()) if m not in found]
        found.update(new)
        open_roles += new
    return found


def _in_full_control(scope: pd.DataFrame) -> pd.DataFrame:
    is_server = pd.isna(scope["database_id"].iloc[0])
    role = FULL_CONTROL_ROLES[0 if is_server else 1]
    role_ids = {p: list(ids) for p, ids in zip(scope["principal_id"], scope["role_ids"]) if ids is not None}
    members = _members(role, role_ids, {n: p for n, p, t in zip(scope["name"], scope["principal_id"], scope["type"]) if t == "R"})
    return scope.loc[scope["principal_id"].isin(members) & (scope["type"] != "R"), [*KD, "principal_id"]]


def privileged_access(principals: DataFrame) -> DataFrame:
    """Who has full control of a server or a database in its latest capture:
    through a role, nested ones included, or a permission of their own."""
    rows = latest_captures(principals)
    # A group is the roles of one server or database, and who is in any.
    by_role = (rows.where((F.size("role_ids") > 0) | F.col("name").isin(*FULL_CONTROL_ROLES)).select(*KD, "principal_id", "name", "type", "role_ids")
               .groupBy(*KD).applyInPandas(_in_full_control, "source_server string, captured_at timestamp_ntz, database_id int, principal_id int"))
    out = ["source_server", "captured_at", "database_id", "principal_id", F.col("name").alias("principal_name"), "type_desc", "is_disabled"]
    found = by_role.withColumnRenamed("database_id", "_database")
    same = [rows[c] == found[c] for c in ("source_server", "principal_id")] + [rows["database_id"].eqNullSafe(found["_database"])]
    through = rows.join(found, same, "left_semi").select(*out, F.lit("role").alias("via"))
    control = F.exists("permissions", lambda p: p["state"].isin("G", "W") & F.when(
        F.col("database_id").isNull(), (p["permission_name"] == "CONTROL SERVER") & (p["class"] == 100),
    ).otherwise((p["permission_name"] == "CONTROL") & (p["class"] == 0)))
    return through.unionByName(rows.where((F.col("type") != "R") & control).select(*out, F.lit("permission").alias("via")))


def permission_changes(principals: DataFrame) -> DataFrame:
    """Permissions added or removed between consecutive captures of each
    server, per principal and securable."""
    key = ["database_id", "principal_id", "class", "major_id", "minor_id", "permission_name", "state"]
    perms = T.principal_permissions(principals).select(*K, *key, "principal_name")
    # A permission listed twice in a capture counts once.
    perms = perms.groupBy(*K, *key).agg(F.first("principal_name").alias("principal_name"))
    pairs = previous_captures(principals)
    later = perms.join(pairs, list(K))
    # The earlier capture's permissions, labelled with the capture after it.
    following = pairs.select(
        "source_server", F.col("previous_captured_at").alias("captured_at"), F.col("captured_at").alias("_next")
    )
    earlier = (
        perms.join(following, list(K))
        .withColumnRenamed("captured_at", "previous_captured_at")
        .withColumnRenamed("_next", "captured_at")
    )
    match = ["source_server", "captured_at", "previous_captured_at"]
    # NULL database ids (server level) compare equal to each other.
    cond = [later[c] == earlier[c] for c in match] + [later[c].eqNullSafe(earlier[c]) for c in key]
    added = later.join(earlier, cond, "left_anti").withColumn("change", F.lit("added"))
    removed = earlier.join(later, [earlier[c] == later[c] for c in match] + [earlier[c].eqNullSafe(later[c]) for c in key],
                           "left_anti").withColumn("change", F.lit("removed"))
    cols = [*K, "previous_captured_at", "database_id", "principal_id", "principal_name", "class", "major_id",
            "minor_id", "permission_name", "state", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


# DuckDB statement of what login_roles returns.  list_sort orders strings
# by their UTF-8 bytes, which is code point order.
LOGIN_ROLES_SQL = """
WITH server AS (
    SELECT * FROM principals WHERE database_id IS NULL
), logins AS (
    SELECT * FROM server
    WHERE type IN ('S', 'U', 'G') AND principal_id > 1 AND NOT starts_with(name, '##')
), memberships AS (
    SELECT source_server, captured_at, principal_id, unnest(role_ids) AS role_id FROM logins
), role_lists AS (
    SELECT m.source_server, m.captured_at, m.principal_id,
           array_to_string(list_sort(list(r.name)), ', ') AS server_roles
    FROM memberships m
    JOIN server r
      ON r.source_server = m.source_server AND r.captured_at = m.captured_at AND r.principal_id = m.role_id
    GROUP BY ALL
)
SELECT l.source_server, l.captured_at, l.principal_id, l.name AS login_name, l.type_desc AS login_type,
       l.is_disabled, strftime(l.create_date, '%Y-%m-%d %H:%M:%S') AS create_date,
       strftime(l.modify_date, '%Y-%m-%d %H:%M:%S') AS modify_date, rl.server_roles
FROM logins l
LEFT JOIN role_lists rl
  ON rl.source_server = l.source_server AND rl.captured_at = l.captured_at AND rl.principal_id = l.principal_id
"""

# DuckDB statement of what object_permissions returns.
OBJECT_PERMISSIONS_SQL = """
WITH perms AS (
    SELECT source_server, captured_at, database_id, principal_id, name AS principal_name,
           type_desc AS principal_type, unnest(permissions, recursive := true)
    FROM principals
    WHERE database_id IS NOT NULL AND principal_id > 4
)
SELECT p.source_server, p.captured_at, p.database_id, p.principal_id, p.principal_name, p.principal_type,
       p.permission_name, p.state_desc, p.major_id AS object_id, p.minor_id, o.type_desc AS object_type,
       o.schema_name, o.name AS object_name
FROM perms p
JOIN object_catalog o
  ON o.source_server = p.source_server AND o.captured_at = p.captured_at AND o.database_id = p.database_id
 AND o.object_id = p.major_id
WHERE p.class = 1
"""

# DuckDB statement of what user_grants returns: a user without permissions
# unnests one NULL element, so it keeps one row.
USER_GRANTS_SQL = """
WITH users AS (
    SELECT source_server, captured_at, database_id, principal_id, name AS user_name, type_desc,
           create_date, modify_date,
           unnest(CASE WHEN len(permissions) > 0 THEN permissions ELSE [NULL] END) AS p
    FROM principals
    WHERE database_id IS NOT NULL AND type IN ('S', 'U', 'G')
      AND name NOT IN ('dbo', 'guest', 'sys', 'INFORMATION_SCHEMA')
)
SELECT u.source_server, u.captured_at, u.database_id, u.principal_id, u.user_name, u.type_desc, u.create_date,
       u.modify_date, u.p.class AS class, u.p.major_id AS major_id, u.p.permission_name AS permission_name,
       u.p.state_desc AS state_desc, o.name AS object_name
FROM users u
LEFT JOIN object_catalog o
  ON u.p.class = 1 AND o.source_server = u.source_server AND o.captured_at = u.captured_at
 AND o.database_id = u.database_id AND o.object_id = u.p.major_id
"""

# DuckDB statement of what linked_server_logins returns.
LINKED_SERVER_LOGINS_SQL = """
WITH linked AS (
    SELECT * FROM (SELECT source_server, captured_at, unnest(linked_servers) AS s FROM server_captures)
    WHERE s.server_id <> 0 AND s.is_linked
), counts AS (
    SELECT source_server, captured_at, count(*) AS linked_server_count FROM linked GROUP BY ALL
), mappings AS (
    SELECT source_server, captured_at, s.server_id AS server_id, s.name AS linked_server_name,
           s.product AS product, s.provider AS provider, s.data_source AS data_source,
           unnest(CASE WHEN len(s.logins) > 0 THEN s.logins ELSE [NULL] END) AS l
    FROM linked
)
SELECT m.source_server, m.captured_at, m.server_id, m.linked_server_name, m.product, m.provider, m.data_source,
       m.l.local_principal_id AS local_principal_id, sp.name AS local_login,
       m.l.uses_self_credential AS uses_self_credential, m.l.remote_name AS remote_name, c.linked_server_count
FROM mappings m
JOIN counts c ON c.source_server = m.source_server AND c.captured_at = m.captured_at
LEFT JOIN principals sp
  ON sp.database_id IS NULL AND sp.source_server = m.source_server AND sp.captured_at = m.captured_at
 AND sp.principal_id = m.l.local_principal_id
"""

# DuckDB statement of what linked_server_options returns, over each
# server's latest capture.
LINKED_SERVER_OPTIONS_SQL = """
WITH latest AS (
    SELECT source_server, max(captured_at) AS captured_at FROM server_captures GROUP BY source_server
), linked AS (
    SELECT * FROM (
        SELECT c.source_server, c.captured_at, unnest(c.linked_servers, recursive := true)
        FROM server_captures c JOIN latest USING (source_server, captured_at))
    WHERE server_id <> 0 AND is_linked
)
SELECT source_server, captured_at, server_id, name AS linked_server_name, o.option_name, o.option_value
FROM linked, unnest([
    {'option_name': 'data access', 'option_value': CAST(is_data_access_enabled AS VARCHAR)},
    {'option_name': 'rpc', 'option_value': CAST(is_remote_login_enabled AS VARCHAR)},
    {'option_name': 'rpc out', 'option_value': CAST(is_rpc_out_enabled AS VARCHAR)},
    {'option_name': 'collation compatible', 'option_value': CAST(is_collation_compatible AS VARCHAR)},
    {'option_name': 'use remote collation', 'option_value': CAST(uses_remote_collation AS VARCHAR)},
    {'option_name': 'lazy schema validation', 'option_value': CAST(lazy_schema_validation AS VARCHAR)},
    {'option_name': 'remote proc transaction promotion',
     'option_value': CAST(is_remote_proc_transaction_promotion_enabled AS VARCHAR)},
    {'option_name': 'connect timeout', 'option_value': CAST(connect_timeout AS VARCHAR)},
    {'option_name': 'query timeout', 'option_value': CAST(query_timeout AS VARCHAR)}
]) AS t(o)
"""

# DuckDB statement of what permission_changes returns: every field of a
# permission compares NULL-safely, so server-level (NULL database) rows match.
PERMISSION_CHANGES_SQL = """
WITH perms AS (
    SELECT DISTINCT source_server, captured_at, database_id, principal_id, principal_name, class, major_id,
           minor_id, permission_name, state
    FROM (SELECT source_server, captured_at, database_id, principal_id, name AS principal_name,
                 unnest(permissions, recursive := true)
          FROM principals)
), pairs AS (
    SELECT * FROM (
        SELECT source_server, captured_at,
               lag(captured_at) OVER (PARTITION BY source_server ORDER BY captured_at) AS previous_captured_at
        FROM (SELECT DISTINCT source_server, captured_at FROM principals))
    WHERE previous_captured_at IS NOT NULL
), later AS (
    SELECT p.*, pr.previous_captured_at FROM perms p JOIN pairs pr USING (source_server, captured_at)
), earlier AS (
    SELECT p.source_server, pr.captured_at, pr.previous_captured_at, p.database_id, p.principal_id,
           p.principal_name, p.class, p.major_id, p.minor_id, p.permission_name, p.state
    FROM perms p JOIN pairs pr ON pr.source_server = p.source_server AND pr.previous_captured_at = p.captured_at
)
SELECT l.source_server, l.captured_at, l.previous_captured_at, l.database_id, l.principal_id, l.principal_name,
       l.class, l.major_id, l.minor_id, l.permission_name, l.state, 'added' AS change
FROM later l
WHERE NOT EXISTS (
    SELECT 1 FROM earlier e
    WHERE e.source_server = l.source_server AND e.captured_at = l.captured_at
      AND e.database_id IS NOT DISTINCT FROM l.database_id AND e.principal_id IS NOT DISTINCT FROM l.principal_id
      AND e.class IS NOT DISTINCT FROM l.class AND e.major_id IS NOT DISTINCT FROM l.major_id
      AND e.minor_id IS NOT DISTINCT FROM l.minor_id AND e.permission_name IS NOT DISTINCT FROM l.permission_name
      AND e.state IS NOT DISTINCT FROM l.state)
UNION ALL
SELECT e.source_server, e.captured_at, e.previous_captured_at, e.database_id, e.principal_id, e.principal_name,
       e.class, e.major_id, e.minor_id, e.permission_name, e.state, 'removed' AS change
FROM earlier e
WHERE NOT EXISTS (
    SELECT 1 FROM later l
    WHERE e.source_server = l.source_server AND e.captured_at = l.captured_at
      AND e.database_id IS NOT DISTINCT FROM l.database_id AND e.principal_id IS NOT DISTINCT FROM l.principal_id
      AND e.class IS NOT DISTINCT FROM l.class AND e.major_id IS NOT DISTINCT FROM l.major_id
      AND e.minor_id IS NOT DISTINCT FROM l.minor_id AND e.permission_name IS NOT DISTINCT FROM l.permission_name
      AND e.state IS NOT DISTINCT FROM l.state)
"""

# DuckDB statement of what mapped_login_permissions returns, over the rows
# of linked_server_logins.
MAPPED_LOGIN_PERMISSIONS_SQL = """
WITH linked AS (""" + LINKED_SERVER_LOGINS_SQL + """), mapped AS (
    SELECT DISTINCT source_server, captured_at, local_login FROM linked WHERE local_login IS NOT NULL
), dbs AS (
    SELECT source_server, captured_at, database_id, name AS database_name
    FROM """ + rows_near_sql("db_captures", "principals") + """
    WHERE state_desc = 'ONLINE' AND database_id > 4
), perms AS (
    SELECT source_server, captured_at, database_id, principal_id, name AS principal_name,
           unnest(permissions, recursive := true)
    FROM principals
    WHERE database_id IS NOT NULL
)
SELECT p.source_server, p.captured_at, p.database_id, d.database_name, p.principal_id, p.principal_name, p.class,
       p.major_id, p.permission_name, p.state, p.state_desc,
       CASE WHEN p.class = 1 THEN (
                SELECT min(o.name) FROM object_catalog o
                WHERE o.source_server = p.source_server AND o.captured_at = p.captured_at
                  AND o.database_id = p.database_id AND o.object_id = p.major_id)
            WHEN p.class = 3 THEN (
                SELECT min(o.schema_name) FROM object_catalog o
                WHERE o.source_server = p.source_server AND o.captured_at = p.captured_at
                  AND o.database_id = p.database_id AND o.schema_id = p.major_id)
       END AS securable
FROM perms p
JOIN dbs d ON d.source_server = p.source_server AND d.captured_at = p.captured_at AND d.database_id = p.database_id
WHERE p.minor_id = 0
  AND EXISTS (SELECT 1 FROM mapped m
              WHERE m.source_server = p.source_server AND m.captured_at = p.captured_at
                AND m.local_login = p.principal_name)
"""
