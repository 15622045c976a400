"""T-SQL scripts that recreate users, permissions and linked servers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keel.functions.columns import quote_name, quote_text
from keel.functions.constants import BUILTIN_USERS
from keel.plans.access import linked_server_options, linked_servers, mapped_login_permissions
from keel.plans.workload import latest_captures
from keel.sources import telemetry as T
from keel.sources.schemas import K, KD


def with_permission_statement(permissions: DataFrame, object_catalog: DataFrame, user: str) -> DataFrame:
    """Add ``statement``, which grants or denies each permission (KD, ``class``,
    ``major_id``, ``minor_id``, ``permission_name``, ``state``) to ``user``.

    NULL for what needs a look by hand: permissions on columns, on unknown
    objects and of other classes.
    """
    objects = object_catalog.select(*KD, F.lit(1).alias("class"), F.col("object_id").alias("major_id"),
                                    F.concat(F.lit(" ON OBJECT::"), quote_name("schema_name"), F.lit("."), quote_name("name")).alias("scope"))
    schemas = object_catalog.select(*KD, F.lit(3).alias("class"), F.col("schema_id").alias("major_id"),
                                    F.concat(F.lit(" ON SCHEMA::"), quote_name("schema_name")).alias("scope"))
    named = permissions.join(objects.unionByName(schemas).distinct(), [*KD, "class", "major_id"], "left")
    verb = F.when(F.col("state").isin("G", "W"), F.lit("GRANT")).when(F.col("state") == "D", F.lit("DENY"))
    scope = F.when(F.col("class") == 0, F.lit("")).otherwise(F.col("scope"))
    option = F.when(F.col("state") == "W", F.lit(" WITH GRANT OPTION")).otherwise(F.lit(""))
    statement = F.concat(verb, F.lit(" "), F.col("permission_name"), scope, F.lit(" TO "), quote_name(user), option, F.lit(";"))
    return named.withColumn("statement", F.when(F.col("minor_id") == 0, statement)).drop("scope")


def user_refresh_script(principals: DataFrame, object_catalog: DataFrame) -> DataFrame:
    """The statements that recreate every database's users and their
    permissions, from each server's latest capture."""
    users = T.database_principals(latest_captures(principals)).where(F.col("type").isin("S", "U", "G") & ~F.col("name").isin(*BUILTIN_USERS))
    who = [*KD, "principal_id", F.col("name").alias("user_name")]
    created = users.select(*who, F.lit("user").alias("kind"), F.lit(None).cast("string").alias("permission_name"),
                           F.concat(F.lit("CREATE USER "), quote_name("name"), F.lit(";")).alias("statement"))
    permissions = with_permission_statement(users.select(*who, F.inline("permissions")), object_catalog, "user_name")
    kind = F.when(F.col("statement").isNull(), F.lit("review")).otherwise(F.lit("permission"))
    return created.unionByName(permissions.select(*KD, "principal_id", "user_name", kind.alias("kind"), "permission_name", "statement"))


def _call(procedure: str, *arguments: tuple[str, Column | str]) -> Column:
    parts = [F.lit(f"EXEC master.dbo.{procedure} ")]
    for i, (name, value) in enumerate(arguments):
        parts += [F.lit(f"{', ' if i else ''}@{name}="), quote_text(value)]
    return F.concat(*parts)


# Parts of a linked-server script, in order.
RECOVERY_PARTS = ("server", "option", "login", "permission")


def linked_server_recovery(server_captures: DataFrame, principals: DataFrame, object_catalog: DataFrame, db_captures: DataFrame) -> DataFrame:
    """The statements that recreate the linked servers of each server's latest
    capture: definitions, options, login mappings and the mapped logins' permissions."""
    latest = latest_captures(server_captures)
    servers = linked_servers(latest)
    define = F.concat(F.lit("IF NOT EXISTS (SELECT 1 FROM master.sys.servers WHERE name = "), quote_text("name"), F.lit(") "),
                      _call("sp_addlinkedserver", ("server", "name"), ("srvproduct", "product"), ("provider", "provider"), ("datasrc", "data_source"),
                            ("location", "location"), ("provstr", "provider_string"), ("catalog", "catalog")), F.lit(";"))
    flag = ~F.col("option_name").isin("connect timeout", "query timeout")
    value = F.coalesce("option_value", F.when(flag, F.lit("false")))
    options = linked_server_options(latest).withColumn("value", value).where("value is not null")
    set_option = F.concat(_call("sp_serveroption", ("server", "linked_server_name"), ("optname", "option_name"), ("optvalue", "value")), F.lit(";"))

    logins = servers.select(*K, "server_id", "name", F.inline("logins"))
    local = T.server_principals(principals).select(*K, F.col("principal_id").alias("local_principal_id"), F.col("name").alias("local_login"))
    mapped = logins.join(local, [*K, "local_principal_id"], "left").where("local_principal_id is null or local_login is not null")
    itself = F.coalesce("uses_self_credential", F.lit(False))
    secret = F.lit(", @rmtpassword=N'<REPLACE_WITH_SECRET>'; -- Password is not recoverable from metadata.")
    map_login = F.concat(_call("sp_addlinkedsrvlogin", ("rmtsrvname", "name"), ("useself", F.when(itself, F.lit("True")).otherwise(F.lit("False"))),
                               ("locallogin", "local_login"), ("rmtuser", "remote_name")), F.when(itself, F.lit(";")).otherwise(secret))

    allowed = mapped_login_permissions(server_captures, principals, object_catalog, db_captures).join(latest.select(*K).distinct(), list(K), "left_semi")
    allowed = with_permission_statement(allowed.withColumn("minor_id", F.lit(0)), object_catalog, "principal_name").where("statement is not null")
    in_database = F.concat(F.lit("USE "), quote_name("database_name"), F.lit("; "), F.col("statement"))

    part = lambda rows, name, statement, server=F.col("server_id"): rows.select(*K, server.alias("server_id"), F.lit(name).alias("part"), statement.alias("statement"))
    return (part(servers, "server", define).unionByName(part(options, "option", set_option)).unionByName(part(mapped, "login", map_login))
            .unionByName(part(allowed, "permission", in_database, F.lit(None).cast("int"))))


def write_scripts(statements: DataFrame, folder: str, script: Sequence[str], order: Sequence[Column | str]) -> None:
    """Write ``statement`` as text, one file for each value of the ``script``
    columns, under ``folder``; NULL statements are left out.  A script comes in ``order``."""
    rows = statements.where("statement is not null").repartition(*script).sortWithinPartitions(*script, *order)
    rows.select(*script, "statement").write.partitionBy(*script).text(folder)
