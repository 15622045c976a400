import datetime as dt
from decimal import Decimal

from keel.plans import access, capacity, workload
from keel.sources.schemas import (
    BACKUP_SETS, DB_CAPTURES, OBJECT_CATALOG, PRINCIPALS, QUERY_STATS, SERVER_CAPTURES, SESSION_SAMPLES,
)
from tests.rows import frame

# All captures below are made up for the tests.
C1 = dt.datetime(2026, 1, 3)
C2 = dt.datetime(2026, 1, 14)


def _k(server="s1", at=C1):
    return {"source_server": server, "captured_at": at}


def test_idle_sessions_count_midnights(spark):
    rows = [
        {**_k(at=dt.datetime(2024, 1, 3, 0, 1)), "session_id": 60, "status": "sleeping",
         "last_batch": dt.datetime(2024, 1, 1, 23, 59), "is_user_process": True, "is_collector": False},
        {**_k(at=dt.datetime(2024, 1, 2, 23, 59)), "session_id": 61, "status": "sleeping",
         "last_batch": dt.datetime(2024, 1, 1, 0, 1), "is_user_process": True, "is_collector": False},
    ]
    got = workload.idle_sessions(frame(spark, SESSION_SAMPLES, rows)).collect()
    assert [r.session_id for r in got] == [60]


def test_job_last_run(spark):
    jobs = [
        {"job_id": "a", "name": "backup", "enabled": True,
         "schedules": [{"schedule_id": 1, "next_run_date": 20260104, "next_run_time": 10000}],
         "history": [{"instance_id": 5, "run_status": 1, "run_date": 20260102, "run_time": 93000, "run_duration": 13005},
                     {"instance_id": 9, "run_status": 0, "run_date": 20260103, "run_time": 10000, "run_duration": 1000000}]},
        {"job_id": "b", "name": "never", "enabled": False, "schedules": [], "history": []},
    ]
    df = frame(spark, SERVER_CAPTURES, [{**_k(), "snapshot_id": "x", "waits": [], "jobs": jobs, "linked_servers": []}])
    got = {r.job_id: r for r in workload.job_last_run(df).collect()}
    assert got["a"].last_run_status == "Failed" and got["a"].last_run_duration == "100:00:00"
    assert got["a"].last_run_time == dt.datetime(2026, 1, 3, 1, 0) and got["a"].schedule_id == 1
    assert got["b"].last_run_status == "Unknown" and got["b"].last_run_duration is None
    assert got["b"].schedule_id is None


def test_wait_shares_skip_benign_waits(spark):
    waits = [{"wait_type": "LCK_M_X", "wait_time_ms": 3000, "signal_wait_time_ms": 500, "waiting_tasks_count": 4},
             {"wait_type": "PAGEIOLATCH_SH", "wait_time_ms": 1000, "signal_wait_time_ms": 0, "waiting_tasks_count": 1},
             {"wait_type": "SLEEP_TASK", "wait_time_ms": 96000, "signal_wait_time_ms": 0, "waiting_tasks_count": 9}]
    caps = [{**_k(), "snapshot_id": "x", "waits": waits, "jobs": [], "linked_servers": []},
            {**_k("s2"), "snapshot_id": "y", "waits": waits[:1], "jobs": [], "linked_servers": []}]
    df = frame(spark, SERVER_CAPTURES, caps)
    got = {(r.source_server, r.wait_type): r for r in workload.wait_stats(df).collect()}
    assert set(got) == {("s1", "LCK_M_X"), ("s1", "PAGEIOLATCH_SH"), ("s2", "LCK_M_X")}
    assert got[("s1", "LCK_M_X")].percentage == Decimal("75.00")
    assert got[("s1", "LCK_M_X")].resource_s == Decimal("2.50")
    # A second server with the same wait types does not change the first's shares.
    assert got[("s2", "LCK_M_X")].percentage == Decimal("100.00")


def test_wait_deltas_restart_on_a_fall(spark):
    def cap(at, ms):
        return {**_k(at=at), "snapshot_id": "x", "jobs": [], "linked_servers": [],
                "waits": [{"wait_type": "LCK_M_X", "wait_time_ms": ms, "signal_wait_time_ms": 0, "waiting_tasks_count": 1}]}
    df = frame(spark, SERVER_CAPTURES, [cap(C1, 100), cap(C2, 160), cap(dt.datetime(2026, 1, 25), 40)])
    got = sorted((r.captured_at, r.wait_time_ms) for r in workload.wait_stats_delta(df).collect())
    assert got == [(C2, 60), (dt.datetime(2026, 1, 25), 40)]


def test_wait_deltas_pair_with_a_capture_without_waits(spark):
    def cap(at, waits):
        return {**_k(at=at), "snapshot_id": "x", "jobs": [], "linked_servers": [],
                "waits": [{"wait_type": t, "wait_time_ms": ms, "signal_wait_time_ms": 0, "waiting_tasks_count": 1}
                          for t, ms in waits]}
    c3 = dt.datetime(2026, 1, 25)
    # The middle capture reports only a benign wait: the last one pairs with
    # it, so LCK_M_X counts whole instead of as a difference from C1.
    df = frame(spark, SERVER_CAPTURES, [cap(C1, [("LCK_M_X", 100)]), cap(C2, [("SLEEP_TASK", 5)]),
                                        cap(c3, [("LCK_M_X", 160)])])
    got = [(r.captured_at, r.previous_captured_at, r.wait_time_ms) for r in workload.wait_stats_delta(df).collect()]
    assert got == [(c3, C2, 160)]


def _object(indexes=None, missing=None, object_id=300, **kw):
    base = {**_k(), "database_id": 5, "object_id": object_id, "schema_id": 1, "schema_name": "dbo", "name": "T",
            "type": "U", "type_desc": "USER_TABLE", "is_ms_shipped": False, "create_date": C1, "modify_date": C1,
            "indexes": indexes, "missing_indexes": missing}
    base.update(kw)
    return base


def test_missing_index_score_and_statement(spark):
    mi = [{"index_handle": 1, "group_handle": 1, "equality_columns": "[a], [b]", "inequality_columns": "[c]",
           "included_columns": "[d]", "user_seeks": 10, "user_scans": 2, "avg_total_user_cost": 1.5,
           "avg_user_impact": 80.0}]
    oc = frame(spark, OBJECT_CATALOG, [_object(missing=mi)])
    db = frame(spark, DB_CAPTURES, [{**_k(), "database_id": 5, "name": "sales", "files": []}])
    r = workload.missing_indexes(oc, db).first()
    assert r.improvement_score == 1440.0 and r.database_name == "sales"
    assert r.create_index_statement == "CREATE NONCLUSTERED INDEX [IX_T_a_b_c] ON [dbo].[T] ([a], [b],[c]) INCLUDE ([d]);"


def test_fragmentation_thresholds(spark):
    idx = [{"index_id": i, "name": f"ix{i}", "type_desc": "NONCLUSTERED", "avg_fragmentation_in_percent": f,
            "page_count": 101} for i, f in [(2, 10.0), (3, 30.0), (4, 30.01), (5, None)]]
    oc = frame(spark, OBJECT_CATALOG, [_object(indexes=idx)])
    db = frame(spark, DB_CAPTURES, [])
    got = {r.index_id: r.recommendation for r in workload.index_fragmentation(oc, db).collect()}
    assert got == {3: "REORGANIZE", 4: "REBUILD"}


def test_unused_indexes_need_a_usage_row(spark):
    idx = [{"index_id": 2, "name": "ix", "type_desc": "NONCLUSTERED", "is_primary_key": False,
            "is_unique_constraint": False, "user_seeks": 0, "user_scans": 0, "user_lookups": 0, "user_updates": 0},
           {"index_id": 3, "name": "ix3", "type_desc": "NONCLUSTERED", "is_primary_key": False,
            "is_unique_constraint": False}]
    oc = frame(spark, OBJECT_CATALOG, [_object(indexes=idx)])
    got = workload.unused_indexes(oc, frame(spark, DB_CAPTURES, [])).collect()
    assert [(r.index_id, r.drop_statement) for r in got] == [(2, "DROP INDEX [ix] ON [dbo].[T];")]


def test_largest_tables_group_by_partition_rows(spark):
    parts = [{"partition_number": i, "rows": n, "total_pages": 128, "used_pages": 64, "data_pages": 32}
             for i, n in [(1, 5), (2, 5), (3, 7)]]
    oc = frame(spark, OBJECT_CATALOG, [_object(indexes=[{"index_id": 1, "name": "pk", "partitions": parts}])])
    assert sorted(r.row_count for r in capacity.largest_tables(oc).collect()) == [5, 7]
    one = capacity.largest_tables_per_table(oc).collect()
    assert [(r.row_count, r.total_mb) for r in one] == [(17, Decimal("3.00"))]


def test_file_io_and_log_segments(spark):
    files = [{"file_id": 1, "name": "d", "type_desc": "ROWS", "num_of_reads": 2, "io_stall_read_ms": 7,
              "num_of_writes": 0, "io_stall_write_ms": 0, "num_of_bytes_read": 1048576, "num_of_bytes_written": 0}]
    dbs = [{**_k(), "database_id": 5 + i, "name": f"d{i}", "state_desc": "ONLINE", "files": files,
            "log_segments": [{"file_id": 2}] * n} for i, n in enumerate([200, 201, 1000, 1001])]
    db = frame(spark, DB_CAPTURES, dbs)
    io = capacity.file_io_stats(db).first()
    assert io.avg_read_stall_ms == Decimal("3.00") and io.avg_write_stall_ms == Decimal("0.00")
    labels = [r.status for r in capacity.log_segment_counts(db).orderBy("vlf_count").collect()]
    assert labels == ["OK", "Warning", "Warning", "High"]


def test_file_io_delta_restart_and_unknown_counters(spark):
    def db(at, reads, writes, stall):
        f = {"file_id": 1, "num_of_reads": reads, "num_of_writes": writes, "num_of_bytes_read": 0,
             "num_of_bytes_written": 0, "io_stall_read_ms": stall, "io_stall_write_ms": 0}
        return {**_k(at=at), "database_id": 5, "name": "d", "files": [f]}
    c3 = dt.datetime(2026, 1, 25)
    # C2 -> c3: reads fell (a restart), and the earlier write count is unknown.
    df = frame(spark, DB_CAPTURES, [db(C1, 10, 4, 30), db(C2, 20, None, 50), db(c3, 5, 9, 12)])
    got = {r.captured_at: r for r in capacity.file_io_delta(df).collect()}
    assert (got[C2].num_of_reads, got[C2].num_of_writes, got[C2].io_stall_read_ms, got[C2].avg_read_stall_ms) == (10, None, 20, 2)
    assert (got[c3].num_of_reads, got[c3].num_of_writes, got[c3].io_stall_read_ms) == (5, None, 12)


def test_backup_history_window_and_config(spark):
    rows = [{**_k(), "database_name": "d", "type": t, "backup_start_date": C1 - dt.timedelta(days=days),
             "backup_size": Decimal(1048576), "media_set_id": i, "devices": devs}
            for i, (t, days, devs) in enumerate([("D", 30, ["x"]), ("L", 1, ["a", "b"]), ("Q", 2, [])])]
    got = capacity.backup_history(frame(spark, BACKUP_SETS, rows)).collect()
    assert [(r.media_set_id, r.backup_type, r.physical_device_name) for r in got] == [(1, "Log", "a"), (1, "Log", "b")]
    db = frame(spark, DB_CAPTURES, [{**_k(), "database_id": 7, "name": "d", "compatibility_level": 160,
                                     "is_auto_close_on": True, "is_auto_shrink_on": False,
                                     "page_verify_option_desc": "NONE", "files": []}])
    r = capacity.config_check(db).first()
    assert (r.auto_close, r.auto_shrink, r.page_verify, r.compatibility) == (
        "Yes - BAD", "No - GOOD", "NONE - BAD", "160 - Consider upgrading")


def test_login_roles_and_user_grants(spark):
    # Made-up logins, roles and users for the test.
    server = [
        {**_k(), "principal_id": 2, "name": "app", "type": "S", "type_desc": "SQL_LOGIN", "create_date": C1,
         "modify_date": C1, "role_ids": [], "permissions": []},
        {**_k(), "principal_id": 3, "name": "ops", "type": "S", "type_desc": "SQL_LOGIN", "create_date": C1,
         "modify_date": C1, "role_ids": [10, 11], "permissions": []},
        {**_k(), "principal_id": 10, "name": "sysadmin", "type": "R", "type_desc": "SERVER_ROLE", "create_date": C1,
         "modify_date": C1, "permissions": []},
        {**_k(), "principal_id": 11, "name": "dbcreator", "type": "R", "type_desc": "SERVER_ROLE", "create_date": C1,
         "modify_date": C1, "permissions": []},
    ]
    users = [
        {**_k(), "database_id": 5, "principal_id": 7, "name": "denied", "type": "S", "type_desc": "SQL_USER",
         "create_date": C1, "modify_date": C1,
         "permissions": [{"class": 1, "major_id": 300, "minor_id": 0, "permission_name": "SELECT", "state": "D",
                          "state_desc": "DENY"}]},
        {**_k(), "database_id": 5, "principal_id": 8, "name": "plain", "type": "S", "type_desc": "SQL_USER",
         "create_date": C1, "modify_date": C1, "permissions": []},
        {**_k(), "database_id": 5, "principal_id": 1, "name": "dbo", "type": "S", "type_desc": "SQL_USER",
         "create_date": C1, "modify_date": C1, "permissions": []},
    ]
    pr = frame(spark, PRINCIPALS, server + users)
    roles = {r.login_name: r.server_roles for r in access.login_roles(pr).collect()}
    assert roles == {"app": None, "ops": "dbcreator, sysadmin"}
    oc = frame(spark, OBJECT_CATALOG, [_object()])
    grants = {r.user_name: r for r in access.user_grants(pr, oc).collect()}
    assert set(grants) == {"denied", "plain"}
    assert grants["denied"].state_desc == "DENY" and grants["denied"].object_name == "T"
    assert grants["plain"].permission_name is None


def test_linked_server_options_from_the_latest_capture(spark):
    ls = [{"server_id": 1, "name": "remote", "is_linked": True, "is_data_access_enabled": True,
           "is_rpc_out_enabled": False, "connect_timeout": 0, "query_timeout": 30, "logins": []},
          {"server_id": 0, "name": "local", "is_linked": False, "logins": []}]
    caps = [{**_k(at=at), "snapshot_id": "x", "waits": [], "jobs": [], "linked_servers": ls} for at in (C1, C2)]
    got = access.linked_server_options(frame(spark, SERVER_CAPTURES, caps)).collect()
    assert len(got) == 9 and {r.captured_at for r in got} == {C2}
    opts = {r.option_name: r.option_value for r in got}
    assert opts["data access"] == "true" and opts["rpc out"] == "false" and opts["query timeout"] == "30"
    assert opts["rpc"] is None


def test_expensive_queries_rank_per_snapshot(spark):
    rows = [{**_k(server), "sql_handle": f"h{i}", "plan_handle": "p", "statement_start_offset": 0,
             "statement_end_offset": -1, "execution_count": 1, "total_worker_time": 1000 * i,
             "total_elapsed_time": 2500, "total_logical_reads": 0, "total_logical_writes": 0,
             "sql_text": "SELECT 1", "query_plan": None if i == 3 else "<p/>"} for server in ("s1", "s2") for i in range(1, 4)]
    got = workload.expensive_queries(frame(spark, QUERY_STATS, rows), frame(spark, DB_CAPTURES, []), limit=1).collect()
    assert sorted((r.source_server, r.rank, r.total_cpu_ms, r.total_duration_ms) for r in got) == [
        ("s1", 1, 2, 2), ("s2", 1, 2, 2)]


def test_database_overview_sums_files_as_sql_does(spark):
    files_all_used_null = [{"file_id": 1, "type_desc": "ROWS", "size_pages": 128},
                           {"file_id": 2, "type_desc": "LOG", "size_pages": 64}]
    files_no_log = [{"file_id": 1, "type_desc": "ROWS", "size_pages": 256, "used_pages": 128},
                    {"file_id": 3, "type_desc": "ROWS", "size_pages": None, "used_pages": None}]
    dbs = frame(spark, DB_CAPTURES, [
        {**_k(), "database_id": 5, "name": "a", "files": files_all_used_null},
        {**_k(), "database_id": 6, "name": "b", "files": files_no_log},
        {**_k(), "database_id": 7, "name": "c", "files": []},
    ])
    backups = frame(spark, BACKUP_SETS, [])
    got = {r.database_id: r for r in capacity.database_overview(dbs, backups).collect()}
    # No file reports used pages: free space is unknown, not the whole size.
    assert (got[5].total_size_mb, got[5].log_size_mb, got[5].free_space_mb) == (Decimal("1.50"), Decimal("0.50"), None)
    # A NULL size is skipped; files but no LOG file give a log size of 0.
    assert (got[6].total_size_mb, got[6].log_size_mb, got[6].free_space_mb) == (Decimal("2.00"), Decimal("0.00"), Decimal("1.00"))
    assert (got[7].total_size_mb, got[7].log_size_mb, got[7].free_space_mb) == (None, None, None)


def test_blocking_chains_match_the_recursive_sql(spark, tmp_path):
    import duckdb

    from keel.plans import blocking

    def s(sid, blocker=None, login=None):
        req = None if blocker is None else {"blocking_session_id": blocker}
        return {**_k(), "session_id": sid, "login_name": login or f"u{sid}", "status": "running",
                "is_user_process": True, "is_collector": False, "last_batch": C1, "request": req}
    # Made-up sessions: 11 -> 1 -> 2 -> 3 (head); 4 <-> 5 is a cycle that 6
    # runs into; 7 waits on a session absent from the snapshot; 8, 9 and 10
    # name themselves, a negative id and 0, so they are not blocked.
    rows = [s(1, 2), s(2, 3), s(3), s(4, 5), s(5, 4), s(6, 4), s(7, 99), s(8, 8), s(9, -2), s(10, 0), s(11, 1)]
    df = frame(spark, SESSION_SAMPLES, rows)
    path = str(tmp_path / "session_samples")
    df.write.parquet(path)
    got = sorted(tuple(r) for r in blocking.blocking_chains(df).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW session_samples AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = sorted(tuple(r) for r in con.execute(blocking.BLOCKING_CHAINS_SQL).fetchall())
    assert got == want
    by_session = {r[2]: r[3:] for r in got}
    assert by_session[11] == (1, 3, 3, False, 3, "u3")
    assert by_session[6][1:4] == (None, None, True)
    assert by_session[7] == (99, 99, 1, False, 1, None)
    assert set(by_session) == {1, 2, 4, 5, 6, 7, 11}


def test_blocking_chains_one_long_chain(spark):
    from keel.plans import blocking

    # A made-up chain of 20,000 sessions, each blocked by the next.
    n = 20000
    df = spark.range(1, n + 1).selectExpr(
        "'s1' AS source_server", "TIMESTAMP_NTZ'2026-01-03 00:00:00' AS captured_at", "CAST(id AS INT) AS session_id",
        "concat('u', id) AS login_name",
        "named_struct('blocking_session_id', CAST(IF(id < 20000, id + 1, 0) AS INT)) AS request",
    )
    got = {r.session_id: (r.head_session_id, r.depth) for r in blocking.blocking_chains(df).collect()}
    assert len(got) == n - 1 and got[1] == (n, n - 1) and got[n - 1] == (n, 1)


def test_mapped_login_permissions_match_the_expected_sql(spark, tmp_path):
    import duckdb

    from keel.sources.schemas import OBJECT_CATALOG

    # Made-up captures whose snapshot keys line up across the four tables.
    cap = {**_k(), "snapshot_id": "x", "waits": [], "jobs": [], "linked_servers": [
        {"server_id": 1, "name": "REMOTE", "is_linked": True,
         "logins": [{"local_principal_id": 10, "uses_self_credential": False, "remote_name": "r"},
                    {"local_principal_id": None, "uses_self_credential": True}]}]}
    dbs = [{**_k(), "database_id": i, "name": f"db{i}", "state_desc": state, "files": []}
           for i, state in [(3, "ONLINE"), (5, "ONLINE"), (6, "OFFLINE")]]

    def perm(cls, major, minor=0, name="SELECT"):
        return {"class": cls, "major_id": major, "minor_id": minor, "permission_name": name, "state": "G",
                "state_desc": "GRANT"}

    def principal(db, pid, name, perms):
        return {**_k(), "database_id": db, "principal_id": pid, "name": name, "type": "S", "type_desc": "SQL_USER",
                "create_date": C1, "modify_date": C1, "role_ids": [], "permissions": perms}
    principals = [
        principal(None, 10, "app_login", []),
        principal(5, 7, "app_login", [perm(1, 100), perm(3, 1, name="ALTER"), perm(0, 0, name="CONNECT"),
                                      perm(1, 100, minor=2), perm(1, 999, name="DELETE")]),
        principal(6, 7, "app_login", [perm(1, 100)]),
        principal(3, 7, "app_login", [perm(1, 100)]),
        principal(5, 8, "someone_else", [perm(1, 100)]),
    ]
    objects = [{**_k(), "database_id": 5, "object_id": 100, "schema_id": 1, "schema_name": "sales", "name": "orders",
                "type": "U", "type_desc": "USER_TABLE", "is_ms_shipped": False, "create_date": C1,
                "modify_date": C1}]
    frames = {"server_captures": frame(spark, SERVER_CAPTURES, [cap]), "principals": frame(spark, PRINCIPALS, principals),
              "object_catalog": frame(spark, OBJECT_CATALOG, objects), "db_captures": frame(spark, DB_CAPTURES, dbs)}
    con = duckdb.connect()
    for name, df in frames.items():
        df.write.parquet(str(tmp_path / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path / name}/*.parquet')")
    got = sorted(tuple(r) for r in access.mapped_login_permissions(
        frames["server_captures"], frames["principals"], frames["object_catalog"], frames["db_captures"]).collect())
    want = sorted(tuple(r) for r in con.execute(access.MAPPED_LOGIN_PERMISSIONS_SQL).fetchall())
    assert got == want
    assert sorted((r[6], r[8], r[11]) for r in got) == [(0, "CONNECT", None), (1, "DELETE", None),
                                                        (1, "SELECT", "orders"), (3, "ALTER", "sales")]


def test_unused_indexes_persistent_match_the_expected_sql(spark, tmp_path):
    import duckdb

    from keel.sources.schemas import OBJECT_CATALOG

    c3 = dt.datetime(2026, 1, 25)

    def ix(index_id, seeks=0):
        return {"index_id": index_id, "name": f"ix{index_id}", "type_desc": "NONCLUSTERED", "is_primary_key": False,
                "is_unique_constraint": False, "user_seeks": seeks, "user_scans": 0, "user_lookups": 0,
                "user_updates": index_id * 10}
    # Made-up catalog: table 300 is in all three captures, index 2 always
    # unused and index 3 read in the last one; table 301 is missing from the
    # last capture; table 302 appears once.
    rows = [
        _object([ix(2), ix(3)], at=C1), _object([ix(2), ix(3)], at=C2), _object([ix(2), ix(3, seeks=5)], at=c3),
        _object([ix(4)], object_id=301, name="U1", at=C1), _object([ix(4)], object_id=301, name="U1", at=C2),
        _object([ix(5)], object_id=302, name="U2", at=C1),
    ]
    for r in rows:
        r["captured_at"] = r.pop("at")
    catalog = frame(spark, OBJECT_CATALOG, rows)
    dbs = frame(spark, DB_CAPTURES, [])
    con = duckdb.connect()
    for name, df in {"object_catalog": catalog, "db_captures": dbs}.items():
        df.write.parquet(str(tmp_path / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path / name}/*.parquet')")
    got = sorted(tuple(r) for r in workload.unused_indexes_persistent(catalog, dbs).collect())
    want = sorted(tuple(r) for r in con.execute(workload.UNUSED_INDEXES_PERSISTENT_SQL).fetchall())
    assert got == want
    assert [(r[2], r[3], r[8], r[9]) for r in got] == [(300, 2, 3, c3), (301, 4, 2, C2)]
