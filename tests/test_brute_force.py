"""Jobs with no expected SQL, against exact computations in Python."""

import math
from collections import defaultdict

import numpy as np

from keel.jobs import lifecycle, telemetry
from keel.sources.tables import read_table


def test_growth_forecast_matches_least_squares(spark, sf0001):
    got = {(r.source_server, r.database_id): r for r in telemetry.database_growth_forecast(spark, sf0001).collect()}
    caps = defaultdict(list)
    for r in read_table(spark, sf0001, "db_captures").collect():
        if r.files:
            size = sum(f.size_pages for f in r.files) * 8 / 1024
            caps[(r.source_server, r.database_id)].append((r.captured_at, size))
    assert caps and set(caps) <= set(got)
    for key, rows in caps.items():
        rows.sort()
        x = np.array([(t - rows[0][0]).total_seconds() / 86400 for t, _ in rows])
        y = np.array([s for _, s in rows])
        r = got[key]
        assert r.captures == len(rows) and math.isclose(r.latest_size_mb, y[-1])
        if len(rows) >= 2 and np.ptp(x) > 0:
            assert math.isclose(r.slope_mb_per_day, np.polyfit(x, y, 1)[0], rel_tol=1e-6, abs_tol=1e-9)


def test_percentiles_lie_within_one_percent_of_exact_ranks(spark, sf0001):
    got = {(r.source_server, r.captured_at): r for r in telemetry.query_elapsed_percentiles_approx(spark, sf0001).collect()}
    values = defaultdict(list)
    for r in read_table(spark, sf0001, "query_stats").collect():
        if r.execution_count:
            values[(r.source_server, r.captured_at)].append(r.total_elapsed_time / r.execution_count / 1000)
    assert set(values) == set(got)
    for key, v in values.items():
        v.sort()
        n = len(v)
        assert got[key].statements == n
        for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            want_rank = math.ceil(q * n)
            value = getattr(got[key], name)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def test_auto_statistics_estimate_within_ten_percent(spark, sf0001):
    exact = {r.column_name: r for r in lifecycle.table_statistics(spark, sf0001).collect()}
    auto = {r.column_name: r for r in lifecycle.table_statistics_auto(spark, sf0001).collect()}
    for name, r in auto.items():
        e = exact[name]
        assert (r.row_count, r.null_count, r.min_value, r.max_value) == (e.row_count, e.null_count, e.min_value, e.max_value)
        assert abs(r.approx_distinct - e.distinct_count) <= 0.1 * e.distinct_count


def test_blocking_chains_by_repeated_lookup(spark, sf0001):
    sessions = defaultdict(dict)
    for r in read_table(spark, sf0001, "session_samples").collect():
        b = r.request.blocking_session_id if r.request else None
        sessions[(r.source_server, r.captured_at)][r.session_id] = (b, r.login_name)
    want = {}
    for snap, ss in sessions.items():
        blocked = {s: b for s, (b, _) in ss.items() if b is not None and b > 0 and b != s}
        heads = {}
        for s in blocked:
            path, cur = [s], blocked[s]
            while cur in blocked and cur not in path:
                path.append(cur)
                cur = blocked[cur]
            heads[s] = None if cur in path else (cur, len(path))
        for s, h in heads.items():
            size = sum(1 for x in heads.values() if h and x and x[0] == h[0]) if h else None
            login = ss.get(h[0], (None, None))[1] if h else None
            want[(*snap, s)] = (blocked[s], h[0] if h else None, h[1] if h else None, h is None, size, login)
    got = {(r.source_server, r.captured_at, r.session_id):
           (r.blocking_session_id, r.head_session_id, r.depth, r.in_cycle, r.blocked_count, r.head_login_name)
           for r in telemetry.blocking_chains(spark, sf0001).collect()}
    assert got == want and got
