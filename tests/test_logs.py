import datetime as dt

from keel.logs import rows as R
from keel.sources.schemas import DDL_EVENTS, ERROR_EVENTS

T0 = dt.datetime(2024, 1, 30, 12)
AS_OF = dt.datetime(2024, 1, 31)


def _events(spark, rows):
    """Made-up error events for the test."""
    full = []
    for i, (number, caught) in enumerate(rows):
        full.append((i, "srv", T0, T0, number, None, None, None, None, f"msg {i}", "u", "h", "db1", "", caught))
    return spark.createDataFrame(full, ERROR_EVENTS)


def test_fields_fall_back_to_the_caught_error(spark):
    caught = (8134, 16, 1, "proc", 12, "Divide by zero")
    df = _events(spark, [(None, caught), (50, caught), (None, None)])
    got = {r.error_id: r for r in R.error_log_ingest_rows(df).collect()}
    assert got[0].error_number == 8134 and got[0].error_message == "msg 0" and got[0].error_line == 12
    assert got[1].error_number == 50
    assert got[2].error_number is None and got[2].application_name == ""
    assert got[0].week_start == dt.datetime(2024, 1, 29)


def test_repeated_arrivals_give_one_row(spark):
    df = _events(spark, [(1, None), (2, None)])
    assert R.error_log_ingest_rows(df.unionByName(df)).count() == 2


def _ddl(spark, docs):
    rows = [(i, "srv", T0, T0, d, "u", "h", "db1", "app") for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, DDL_EVENTS)


def test_ddl_documents(spark):
    # Made-up DDL event documents for the test, some deliberately broken.
    docs = [
        "<EVENT_INSTANCE><EventType>ALTER_TABLE</EventType><ObjectName>dbo.T</ObjectName>"
        "<TSQLCommand><CommandText>ALTER TABLE dbo.T ADD c int; -- a &lt;b&gt; &amp; c</CommandText></TSQLCommand>"
        "</EVENT_INSTANCE>",
        "<EVENT_INSTANCE><EventType>DROP_VIEW</EventType><ObjectName>dbo.V</ObjectName></EVENT_INSTANCE>",
        "<EVENT_INSTANCE><EventType>CREATE_VIEW</EventType><ObjectName>dbo.V</Obj",
        "",
        None,
        "<OTHER><EventType>X</EventType></OTHER>",
        "<EVENT_INSTANCE><EventType>CREATE_TABLE</EventType><TSQLCommand><CommandText>" + "x" * 5000
        + "</CommandText></TSQLCommand></EVENT_INSTANCE>",
    ]
    df = _ddl(spark, docs)
    rows = {r.error_id: r for r in R.ddl_event_extract_rows(df).collect()}
    assert set(rows) == {0, 1, 6}
    assert rows[0].error_message == "DDL Event: ALTER_TABLE\r\nCommand: ALTER TABLE dbo.T ADD c int; -- a <b> & c"
    assert rows[0].error_number == 50001 and rows[0].error_severity == 10 and rows[0].error_procedure == "dbo.T"
    assert rows[1].error_message is None
    assert len(rows[6].error_message) == len("DDL Event: CREATE_TABLE\r\nCommand: ") + 3900
    reasons = {r.error_id: r.reason for r in R.ddl_quarantine_rows(df).collect()}
    assert set(reasons) == {2, 3, 4, 5}


def test_only_whole_ddl_documents_count(spark):
    # Made-up DDL event documents for the test, some deliberately broken.
    one = "<EVENT_INSTANCE><EventType>DROP_VIEW</EventType></EVENT_INSTANCE>"
    docs = [one, f"<!-- note --><?tool x?>{one}", f'<?xml version="1.0" encoding="utf-16"?>\n{one}\n<!-- end -->',
            one + one, f"{one} and more", f"{one}<OTHER/>", f"text {one}", f"<!-- <EVENT_INSTANCE> --><OTHER>{one}</OTHER>"]
    df = _ddl(spark, docs)
    assert {r.error_id for r in R.ddl_event_extract_rows(df).collect()} == {0, 1, 2}
    reasons = {r.error_id: r.reason for r in R.ddl_quarantine_rows(df).collect()}
    assert reasons == {**{i: "malformed document" for i in range(3, 7)}, 7: "root is not EVENT_INSTANCE"}


def test_parsed_ddl_documents_are_not_parsed_again(spark):
    from keel.logs import rows

    parsed = rows.parse_ddl(spark.createDataFrame([("<EVENT_INSTANCE/>",)], "event_xml string"))
    assert rows.parse_ddl(parsed) is parsed
