"""Archive operators on small made-up archives."""

from tidemark.operators import archive as arc

W = "orders-2024-02-01T03:00:00.000Z-2024-02-01T04:00:00.000Z"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number int, value string")


def test_accumulation_gap_found(spark):
    # made-up archive: pane 1 forgets line "EAI=" of pane 0; pane 2 repeats everything
    rows = [(f"a/w-0/{W}-pane-0-00000-of-00001", 1, "EAE="), (f"a/w-0/{W}-pane-0-00000-of-00001", 2, "EAI="),
            (f"a/w-0/{W}-pane-1-00000-of-00001", 1, "EAE="),
            (f"a/w-0/{W}-pane-2-last-00000-of-00001", 1, "EAE="),
            (f"a/w-0/{W}-pane-2-last-00000-of-00001", 2, "EAI=")]
    got = [(r.folder, r.pane_index, r.next_pane, r.missing_lines)
           for r in arc.accumulation_gaps(_lines(spark, rows)).collect()]
    assert got == [("a/w-0", 0, 1, 1)]


def test_latest_pane_and_window_counts(spark):
    rows = [(f"a/w-0/{W}-pane-0-00000-of-00001", 1, ""),
            (f"a/w-0/{W}-pane-1-last-00000-of-00001", 1, ""),
            (f"a/w-0/{W}-pane-1-last-00000-of-00001", 2, "EAE="),
            (f"a/w-0/{W}-pane-1-last-00000-of-00001", 3, "not base64!"),
            (f"a/w-1/{W}-pane-0-00000-of-00001", 1, "EAI=")]
    counts = {(r.type, r.events) for r in arc.window_type_counts(_lines(spark, rows)).collect()}
    assert counts == {("ORDER", 1), ("SELL", 1), ("REFUND", 1)}
    audit = {(r.folder, r["class"], r.lines) for r in arc.line_audit(_lines(spark, rows)).collect()}
    assert audit == {("a/w-0", "blank", 2), ("a/w-0", "ok", 1), ("a/w-0", "bad_base64", 1), ("a/w-1", "ok", 1)}
