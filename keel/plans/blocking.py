"""Blocking chains: for every blocked request, the head of its chain.

Following blockers is a walk over a graph; each snapshot's graph is small
(one server's sessions, at most a few tens of thousands), so Spark groups
the sessions by snapshot and each group is walked with pandas in one task.
Groups are bounded by one server's session limit, never by the data size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.sources.schemas import K

CHAIN_SCHEMA = (
    "source_server string, captured_at timestamp_ntz, session_id int, blocking_session_id int, "
    "head_session_id int, depth int, in_cycle boolean, blocked_count bigint, head_login_name string"
)


def _walk(snapshot: pd.DataFrame) -> pd.DataFrame:
    snapshot = snapshot.drop_duplicates("session_id")
    login = dict(zip(snapshot["session_id"], snapshot["login_name"]))
    blocker = {}
    for sid, b in zip(snapshot["session_id"], snapshot["blocker"]):
        if pd.notna(b) and b > 0 and b != sid:
            blocker[int(sid)] = int(b)
    # Each blocked session is resolved once: a walk stops at a session
    # already resolved, a session nobody blocks (the head) or a revisit (a
    # cycle), and every session on the walk takes its answer from there.
    # The work is linear in the sessions even for one long chain.
    resolved: dict[int, tuple] = {}
    for start in blocker:
        path, on_path, cur = [], set(), start
        while True:
            if cur in resolved:
                head, depth, cycle = resolved[cur]
                break
            if cur not in blocker:
                head, depth, cycle = cur, 0, False
                break
            if cur in on_path:
                head, depth, cycle = None, None, True
                break
            on_path.add(cur)
            path.append(cur)
            cur = blocker[cur]
        for node in reversed(path):
            if not cycle:
                depth += 1
            resolved[node] = (head, depth, cycle)
    heads = {s: resolved[s][0] for s in blocker}
    depths = {s: resolved[s][1] for s in blocker}
    cycles = {s: resolved[s][2] for s in blocker}
    out = pd.DataFrame({
        "session_id": list(blocker),
        "blocking_session_id": [blocker[s] for s in blocker],
        "head_session_id": [heads[s] for s in blocker],
        "depth": [depths[s] for s in blocker],
        "in_cycle": [cycles[s] for s in blocker],
    })
    if out.empty:
        return pd.DataFrame(columns=CHAIN_SCHEMA_COLUMNS)
    counts = out.loc[~out["in_cycle"]].groupby("head_session_id").size()
    out["blocked_count"] = out["head_session_id"].map(counts)
    out["head_login_name"] = out["head_session_id"].map(lambda h: login.get(h) if pd.notna(h) else None)
    out.insert(0, "captured_at", snapshot["captured_at"].iloc[0])
    out.insert(0, "source_server", snapshot["source_server"].iloc[0])
    for c in ("head_session_id", "depth", "blocked_count"):
        out[c] = out[c].astype("Int64")
    return out[CHAIN_SCHEMA_COLUMNS]


CHAIN_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in CHAIN_SCHEMA.split(",")]


def blocking_chains(session_samples: DataFrame) -> DataFrame:
    """Head, depth and cycle flag of the blocking chain of every blocked
    session, per snapshot."""
    sessions = session_samples.select(
        *K, "session_id", "login_name", F.col("request.blocking_session_id").alias("blocker")
    )
    return sessions.groupBy(*K).applyInPandas(_walk, CHAIN_SCHEMA)


# DuckDB statement of what blocking_chains returns: a recursive walk that
# carries the sessions seen so far and stops at a revisit (a cycle) or at a
# session with no blocker (the head).
BLOCKING_CHAINS_SQL = """
WITH RECURSIVE sessions AS (
    SELECT source_server, captured_at, session_id, login_name, request.blocking_session_id AS blocker
    FROM session_samples
), edges AS (
    SELECT source_server, captured_at, session_id, blocker
    FROM sessions
    WHERE blocker > 0 AND blocker <> session_id
), walk(source_server, captured_at, start, cur, steps, seen) AS (
    SELECT source_server, captured_at, session_id, blocker, 1, [session_id] FROM edges
    UNION ALL
    SELECT w.source_server, w.captured_at, w.start, e.blocker, w.steps + 1, list_append(w.seen, w.cur)
    FROM walk w
    JOIN edges e ON e.source_server = w.source_server AND e.captured_at = w.captured_at AND e.session_id = w.cur
    WHERE NOT list_contains(w.seen, w.cur)
), ends AS (
    SELECT w.source_server, w.captured_at, w.start,
           bool_or(list_contains(w.seen, w.cur)) AS in_cycle,
           max(CASE WHEN e.session_id IS NULL AND NOT list_contains(w.seen, w.cur) THEN w.cur END) AS head,
           max(CASE WHEN e.session_id IS NULL AND NOT list_contains(w.seen, w.cur) THEN w.steps END) AS depth
    FROM walk w
    LEFT JOIN edges e ON e.source_server = w.source_server AND e.captured_at = w.captured_at AND e.session_id = w.cur
    GROUP BY ALL
), chains AS (
    SELECT c.source_server, c.captured_at, c.start AS session_id, g.blocker AS blocking_session_id,
           CASE WHEN NOT c.in_cycle THEN c.head END AS head_session_id,
           CAST(CASE WHEN NOT c.in_cycle THEN c.depth END AS INTEGER) AS depth, c.in_cycle
    FROM ends c
    JOIN edges g ON g.source_server = c.source_server AND g.captured_at = c.captured_at AND g.session_id = c.start
)
SELECT c.*,
       CASE WHEN NOT c.in_cycle THEN count(*) FILTER (WHERE NOT c.in_cycle)
            OVER (PARTITION BY c.source_server, c.captured_at, c.head_session_id) END AS blocked_count,
       h.login_name AS head_login_name
FROM chains c
LEFT JOIN sessions h
  ON h.source_server = c.source_server AND h.captured_at = c.captured_at AND h.session_id = c.head_session_id
"""
