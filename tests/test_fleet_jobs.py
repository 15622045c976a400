"""Jobs over the error log and fleet captures against plain computations, on
rows made up for these tests."""

import datetime as dt
import random

from rows import frame

from keel.plans import access, scripts
from keel.sources import schemas

DAY = dt.datetime(2026, 1, 10)
HOUR = dt.timedelta(hours=1)


def _set(rows, *columns):
    return sorted((tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in columns) for r in rows), key=repr)


def _principal(scope, i, name, kind="S", roles=None, permissions=(), at=DAY):
    return {"source_server": "s", "captured_at": at, "database_id": scope, "principal_id": i, "name": name, "type": kind, "type_desc": kind,
            "role_ids": roles, "permissions": [dict(zip(("class", "major_id", "minor_id", "permission_name", "state"), p)) for p in permissions]}


def test_full_control_through_nested_roles(spark):
    chain = [_principal(7, 100 + i, f"r{i}", "R", [99 + i] if i else [9, 149]) for i in range(50)]  # a deep chain that closes on itself
    rows = chain + [
        _principal(7, 9, "db_owner", "R", None), _principal(7, 1, "deep", roles=[149]), _principal(7, 2, "direct ", roles=[9, 9]), _principal(7, 3, "none", roles=[]),
        _principal(7, 4, "grant", permissions=[(0, 0, 0, "CONTROL", "W")]), _principal(7, 5, "denied", permissions=[(0, 0, 0, "CONTROL", "D")]),
        _principal(7, 6, "object", permissions=[(1, 5, 0, "CONTROL", "G")]), _principal(8, 1, "other", roles=[9]), _principal(8, 9, "sysadmin", "R"),
        _principal(None, 9, "sysadmin", "R"), _principal(None, 1, "both", roles=[9], permissions=[(100, 0, 0, "CONTROL SERVER", "G")]),
        _principal(None, 2, "db_owner", "S"), _principal(None, 3, "no", roles=[2]), _principal(7, 3, "none", roles=[9], at=DAY - HOUR),
    ]
    found = access.privileged_access(frame(spark, schemas.PRINCIPALS, rows)).collect()
    assert _set(found, "database_id", "principal_name", "via") == sorted(
        [(7, "deep", "role"), (7, "direct ", "role"), (7, "grant", "permission"), (None, "both", "role"), (None, "both", "permission")], key=repr)


def test_user_scripts_quote_names_and_flag_the_rest(spark, tmp_path):
    permissions = [(0, 0, 0, "CONNECT", "G"), (1, 11, 0, "SELECT", "W"), (1, 11, 0, "SELECT", "W"), (3, 2, 0, "ALTER", "D"), (1, 11, 4, "UPDATE", "G"), (1, 99, 0, "SELECT", "G"), (6, 1, 0, "EXECUTE", "G"), (0, 0, 0, "X", "R")]
    rows = [_principal(5, 7, "o]b'r", permissions=permissions), _principal(5, 1, "dbo"), _principal(5, 8, "role", "R"), _principal(None, 7, "login")]
    catalog = [{"source_server": "s", "captured_at": DAY, "database_id": 5, "object_id": 11 + i, "schema_id": 2, "schema_name": "s]a", "name": "t b"} for i in range(2)]
    found = scripts.user_refresh_script(frame(spark, schemas.PRINCIPALS, rows), frame(spark, schemas.OBJECT_CATALOG, catalog))
    select = "GRANT SELECT ON OBJECT::[s]]a].[t b] TO [o]]b'r] WITH GRANT OPTION;"
    expected = [("user", "CREATE USER [o]]b'r];"), ("permission", "GRANT CONNECT TO [o]]b'r];"), ("permission", select), ("permission", select),
                ("permission", "DENY ALTER ON SCHEMA::[s]]a] TO [o]]b'r];")] + [("review", None)] * 4
    assert _set(found.collect(), "kind", "statement") == sorted(expected, key=repr)
    scripts.write_scripts(found, str(tmp_path / "out"), ["source_server", "database_id"], [found["kind"] != "user", "statement"])
    files = list((tmp_path / "out" / "source_server=s" / "database_id=5").glob("*.txt"))
    assert len(files) == 1 and files[0].read_text().splitlines() == [expected[0][1], expected[4][1], expected[1][1], select, select]


def test_linked_server_script(spark):
    logins = [{"local_principal_id": None, "uses_self_credential": True, "remote_name": None}, {"local_principal_id": 7, "uses_self_credential": False, "remote_name": "r'x"},
              {"local_principal_id": 99, "uses_self_credential": True, "remote_name": None}]
    server = {"server_id": 1, "name": "L'1", "is_linked": True, "product": "", "provider": "P", "is_data_access_enabled": True, "connect_timeout": 5, "logins": logins}
    captures = [{"source_server": "s", "captured_at": DAY, "linked_servers": [server, {"server_id": 0, "name": "self", "is_linked": False}]}]
    rows = [_principal(None, 7, "ann"), _principal(5, 3, "ann", permissions=[(0, 0, 0, "CONNECT", "G"), (1, 99, 0, "SELECT", "G")])]
    names = [{"source_server": "s", "captured_at": DAY + HOUR / 60, "database_id": 5, "name": "d]b", "state_desc": "ONLINE"}]
    found = scripts.linked_server_recovery(frame(spark, schemas.SERVER_CAPTURES, captures), frame(spark, schemas.PRINCIPALS, rows),
                                           frame(spark, schemas.OBJECT_CATALOG, []), frame(spark, schemas.DB_CAPTURES, names)).collect()
    by_part = {part: sorted(r["statement"] for r in found if r["part"] == part) for part in scripts.RECOVERY_PARTS}
    assert by_part["server"] == ["IF NOT EXISTS (SELECT 1 FROM master.sys.servers WHERE name = N'L''1') EXEC master.dbo.sp_addlinkedserver @server=N'L''1', @srvproduct=N'', "
                                 "@provider=N'P', @datasrc=NULL, @location=NULL, @provstr=NULL, @catalog=NULL;"]
    option = "EXEC master.dbo.sp_serveroption @server=N'L''1', @optname=N'{}', @optvalue=N'{}';"
    assert len(by_part["option"]) == 8 and {option.format("data access", "true"), option.format("rpc", "false"), option.format("connect timeout", "5")} <= set(by_part["option"])
    login = "EXEC master.dbo.sp_addlinkedsrvlogin @rmtsrvname=N'L''1', @useself="
    assert by_part["login"] == [login + "N'False', @locallogin=N'ann', @rmtuser=N'r''x', @rmtpassword=N'<REPLACE_WITH_SECRET>'; -- Password is not recoverable from metadata.",
                                login + "N'True', @locallogin=NULL, @rmtuser=NULL;"]
    assert by_part["permission"] == ["USE [d]]b]; GRANT CONNECT TO [ann];"]
