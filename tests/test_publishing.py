"""Published tables, refresh modes, change merges and exports."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from condmon.jobs import publishing as J
from condmon.operators.upsert import upsert_rows
from condmon.plans import changes
from condmon.sinks import table
from condmon.sinks.refresh import OutputSpec, refresh_outputs, validate
from condmon.sources import read_table

SQL_CHECKED = [
    "recheck_report_partitioned",
    "sink_replace",
    "sink_append_partitioned",
    "refresh_outputs",
    "latest_change_per_order",
    "work_order_upsert",
    "work_orders_as_of_capture",
    "recheck_report_incremental",
    "recheck_report_restart",
    "recheck_report_append",
    "recheck_report_reprocess",
    "recheck_report_for_done_day",
    "recheck_report_upsert_partitioned",
    "recheck_report_changes",
    "recheck_ok_export",
    "recheck_requests_export",
]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="condmon-pub-")


def test_manifest_lists_exactly_the_current_files(spark, sf0001):
    out = _scratch()
    files = J.table_manifest(spark, sf0001, out_dir=out)
    path = f"{out}/recheck_report"
    rows = files.collect()
    assert sum(r.rows for r in rows) == table.read(spark, path).count()
    listed = {r.file_path for r in rows}
    assert listed == set(table.current_files(spark, path))
    # Only the second publication's files are listed.
    assert all("_SUCCESS" not in f for f in listed)
    manifest = Path(out.replace("file:", "")) / "recheck_report/_symlink_format_manifest/manifest"
    assert set(manifest.read_text().split()) == listed
    for r in rows:
        assert f"/YEAR={r.YEAR}/" in r.file_path or r.YEAR is None
    direct = spark.read.parquet(*listed).count()
    assert direct == table.read(spark, path).count()


def test_failed_computation_keeps_previous_version(spark):
    path = f"{_scratch()}/t"
    table.replace(spark.range(5).withColumn("v", F.lit("old")), path)
    broken = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error("boom")).otherwise("new"))
    with pytest.raises(Exception):
        table.replace(broken, path)
    assert sorted(r.v for r in table.read(spark, path).collect()) == ["old"] * 5


def test_replace_from_itself(spark):
    path = f"{_scratch()}/t"
    table.replace(spark.range(4).withColumn("v", F.col("id") * 10), path)
    table.replace(table.read(spark, path).where("id % 2 = 0"), path)
    assert sorted(r.v for r in table.read(spark, path).collect()) == [0, 20]


def _kv(spark, rows):
    # Key k, partition p, value v, sequence seq.
    return spark.createDataFrame(rows, "k int, p string, v string, seq int")


def test_refresh_modes(spark):
    stored = [(1, "a", "old", 0), (2, "b", "old", 0), (3, "c", "old", 0), (None, "a", "old", 0)]
    batch = [(2, "a", "new", 1), (4, "a", "first", 1), (4, "a", "last", 2), (None, "a", "new", 1)]
    root = _scratch()
    specs = {
        "appended": OutputSpec(refresh_type="merge", merge_type="add_rows", partition_columns=["p"]),
        "upserted": OutputSpec(
            primary_keys=["k"], refresh_type="merge", merge_type="add_rows_upsert",
            partition_columns=["p"], upsert_order=["seq"],
        ),
        "replaced": OutputSpec(refresh_type="replace", partition_columns=["p"]),
    }
    first = {name: _kv(spark, stored) for name in specs}
    assert set(refresh_outputs(False, specs, first, root).values()) == {"replace"}
    second = {name: _kv(spark, batch) for name in specs}
    actions = refresh_outputs(False, specs, second, root)
    assert actions == {"appended": "add_rows", "upserted": "add_rows_upsert", "replaced": "replace"}
    got = {name: sorted(table.read(spark, f"{root}/{name}").collect(), key=str) for name in specs}
    assert len(got["appended"]) == 8
    assert len(got["replaced"]) == 4
    up = {(r.k, r.p, r.v) for r in got["upserted"]}
    assert up == {(1, "a", "old"), (3, "c", "old"), (2, "a", "new"), (4, "a", "last"), (None, "a", "old"), (None, "a", "new")}
    assert len(got["upserted"]) == 6
    # Key 2 moved from partition b to a, leaving b empty; c was untouched.
    files = table.current_files(spark, f"{root}/upserted")
    assert any("/p=c/" in f for f in files)
    assert not any("/p=b/" in f for f in files)


def test_invalid_specs_fail_before_writing(spark):
    root = _scratch()
    df = _kv(spark, [(1, "a", "x", 0)])
    for spec in [
        OutputSpec(refresh_type="sometimes"),
        OutputSpec(refresh_type="merge", merge_type="squash"),
        OutputSpec(refresh_type="merge", merge_type="add_rows_upsert"),
        OutputSpec(refresh_type="merge", merge_type="process"),
    ]:
        with pytest.raises(ValueError):
            validate(spec)
        with pytest.raises(ValueError):
            refresh_outputs(False, {"good": OutputSpec(), "bad": spec}, {"good": df, "bad": df}, root)
        assert not table.exists(spark, f"{root}/good")


def test_reprocess_uses_the_rule_result(spark):
    root = _scratch()
    path = f"{root}/t"
    table.replace(_kv(spark, [(1, "a", "old", 0), (2, "b", "old", 0), (3, "c", "old", 0), (None, "a", "old", 0)]), path)

    def keep_unmatched(stored, batch, keys, parts):
        return stored.join(batch.select(*keys), keys, "left_anti")

    table.reprocess(_kv(spark, [(2, "a", "new", 1)]), path, keep_unmatched, ["k"])
    assert sorted((r.k is None, r.k) for r in table.read(spark, path).collect()) == [(False, 1), (False, 3), (True, None)]

    def failing(stored, batch, keys, parts):
        raise RuntimeError("rule failed")

    with pytest.raises(RuntimeError):
        table.reprocess(_kv(spark, [(9, "a", "x", 1)]), path, failing, ["k"])
    assert table.read(spark, path).count() == 3


def test_changes_merge_once_in_any_order(spark, sf0001):
    from condmon.plans import stored_orders
    from condmon.sources import read_table

    path = f"{_scratch()}/work_orders"
    orders = read_table(spark, sf0001, "mmat_mncw")
    changes = read_table(spark, sf0001, "mncw_increment")
    # Made up: a change without an order number, and one order changed twice.
    row = changes.where("mncw_work_order_no IS NOT NULL").orderBy("chg_seq").limit(1)

    def change(seq, number, remark):
        cells = {"chg_seq": F.lit(seq).cast("long"), "mncw_work_order_no": F.lit(number).cast("string")}
        return row.withColumns(cells | {"mncw_remarks": F.lit(remark)})

    old, new, nameless = change(10, "CW-A", "old"), change(11, "CW-A", "new"), change(12, None, "nameless")
    other = change(10, "CW-B", "other").unionByName(change(12, "CW-C", "third"))
    stored_orders.store_work_orders(orders, path)
    # Batches of equal range and size, re-sent copies, and an older change last.
    for batch in (new.unionByName(nameless), other, nameless.unionByName(nameless).unionByName(new), old):
        stored_orders.merge_changes(batch, path)
    stored = stored_orders.stored_work_orders(spark, path)
    made = stored.where("mncw_remarks IN ('old', 'new', 'other', 'third', 'nameless')")
    assert sorted((r.mncw_work_order_no or "", r.mncw_remarks) for r in made.collect()) == [
        ("", "nameless"),
        ("CW-A", "new"),
        ("CW-B", "other"),
        ("CW-C", "third"),
    ]
    assert stored.count() == orders.count() + 4


def test_changes_merged_again_rewrite_no_stored_orders(spark, sf0001):
    from condmon.plans import stored_orders
    from condmon.sources import read_table

    path = f"{_scratch()}/work_orders"
    stored_orders.store_work_orders(read_table(spark, sf0001, "mmat_mncw"), path)
    changes = read_table(spark, sf0001, "mncw_increment")
    stored_orders.merge_changes(changes, path)
    merged = {r.file_path for r in table.manifest(spark, path).where("rows > 0").collect()}
    stored_orders.merge_changes(changes, path)
    assert {r.file_path for r in table.manifest(spark, path).where("rows > 0").collect()} == merged


def test_names_with_spaces_and_percent_signs(spark):
    path = f"{_scratch()}/a table"
    values = ["MECH%", "EL_C", "M\\E", "a b", None]
    rows = [(i, v, "old", 7) for i, v in enumerate(values)]
    schema = "k long, g string, v string, n int"
    table.replace(spark.createDataFrame(rows, schema), path, ["g", "n"])
    table.upsert(spark.createDataFrame([(0, "MECH%", "new", 7), (3, "a b", "new", 8)], schema), path, ["k"])
    new_row = spark.createDataFrame([(4, None, "day", 7)], schema)
    table.replace_where(new_row, path, F.col("k") == 4)
    stored = table.read(spark, path)
    assert dict(stored.dtypes)["n"] == "int"
    assert sorted((r.k, r.g, r.v, r.n) for r in stored.collect()) == [
        (0, "MECH%", "new", 7),
        (1, "EL_C", "old", 7),
        (2, "M\\E", "old", 7),
        (3, "a b", "new", 8),
        (4, None, "day", 7),
    ]
    listed = table.manifest(spark, path).collect()
    assert sum(r.rows for r in listed) == 5 and {r.g for r in listed if r.rows} == set(values)


def test_stopped_commit_leaves_the_table_readable(spark, monkeypatch):
    from condmon.sinks import fs

    path = f"{_scratch()}/t"
    table.replace(_kv(spark, [(1, "a", "x", 1)]), path)
    with monkeypatch.context() as stopped:
        stopped.setattr(fs, "_rename", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.replace(_kv(spark, [(2, "a", "x", 1)]), path)
    assert [r.k for r in table.read(spark, path).collect()] == [1]
    table.replace(_kv(spark, [(3, "a", "x", 1)]), path)
    assert [r.k for r in table.read(spark, path).collect()] == [3]
    # Files listed by a stopped append don't come back with a later one.
    with monkeypatch.context() as stopped:
        stopped.setattr(fs, "_rename", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.append(_kv(spark, [(4, "a", "x", 1)]), path)
    table.append(_kv(spark, [(5, "a", "x", 1)]), path)
    table.append(_kv(spark, [(6, "a", "x", 1)]), path)
    assert sorted(r.k for r in table.read(spark, path).collect()) == [3, 5, 6]


def test_appends_list_only_their_own_files(spark):
    path = f"{_scratch()}/t"
    for k in range(4):
        table.append(_kv(spark, [(k, "a", "x", 1)]), path)
    listed = spark.read.parquet(f"{path}/files").groupBy("version").count().collect()
    assert {r.version for r in listed} == {0, 1, 2, 3} and len({r["count"] for r in listed}) == 1
    assert table.read(spark, path).count() == 4


def test_small_upserts_broadcast_and_name_no_files(spark):
    path = f"{_scratch()}/t"
    stored = spark.range(5000).selectExpr("id AS k", "'a' AS p", "'x' AS v", "1L AS seq").repartition(4)
    table.replace(stored, path)
    plans = []

    def merge(old, batch, keys):
        merged = upsert_rows(old, batch, keys)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    table.upsert(_kv(spark, [(7, "b", "new", 2), (9999, "b", "new", 2)]), path, ["k"], merge)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert "_metadata" not in plans[0] and "INSET" not in plans[0]
    found = table.read(spark, path)
    assert found.count() == 5001 and found.where("v = 'new'").count() == 2


def test_exports_keep_all_lines_when_files_are_split(spark, sf0001):
    out = _scratch()
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 20)
    try:
        lines = J.recheck_ok_export(spark, sf0001, out_dir=out).orderBy("line_no").collect()
        requests = J.recheck_requests_export(spark, sf0001, out_dir=out).orderBy("req_id", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(lines) > 20
    assert (Path(out) / "recheck_ok_report.xls").read_text().split("\n")[:-1] == [r.line for r in lines]
    files = set(Path(out).glob("recheck_ok_*.xls")) - {Path(out) / "recheck_ok_report.xls"}
    written = {int(f.stem.rsplit("_", 1)[1]): f.read_text().split("\n")[:-1] for f in files}
    assert written == {i: [r.line for r in requests if r.req_id == i] for i in {r.req_id for r in requests}}


def test_export_file_shape(spark, sf0001):
    out = _scratch()
    lines = J.recheck_ok_export(spark, sf0001, out_dir=out).orderBy("line_no").collect()
    text = (Path(out) / "recheck_ok_report.xls").read_text().split("\n")
    assert text[-1] == ""
    assert text[:-1] == [r.line for r in lines]
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert all(line.count("\t") == 26 for line in text[4:-1])


def test_request_export_files(spark, sf0001):
    out = _scratch()
    lines = J.recheck_requests_export(spark, sf0001, out_dir=out)
    per_req = {r.req_id: r["count"] for r in lines.groupBy("req_id").count().collect()}
    files = sorted(Path(out).glob("recheck_ok_*.xls"))
    assert len(files) == len(per_req) == 60
    for f in files:
        req_id = int(f.stem.rsplit("_", 1)[1])
        assert len(f.read_text().split("\n")) - 1 == per_req[req_id]
    # A rerun into the same folder overwrites each file.
    J.recheck_requests_export(spark, sf0001, out_dir=out)
    assert sorted(Path(out).glob("recheck_ok_*.xls")) == files
    req_id = int(files[0].stem.rsplit("_", 1)[1])
    assert len(files[0].read_text().split("\n")) - 1 == per_req[req_id]


def test_tasks_write_whole_export_files(spark, monkeypatch):
    from condmon.sinks import fs
    from condmon.sinks.text import write_text_file, write_text_files

    moved = []
    rename = fs.rename_replacing
    monkeypatch.setattr(fs, "rename_replacing", lambda spark, src, dst: (moved.append(src), rename(spark, src, dst)))
    out = _scratch()
    number = F.col("id") + 1
    line = F.when(F.col("id") % 1000 != 5, F.concat(F.lit("line "), number.cast("string")))
    name = F.when(F.col("id") % 50 == 0, "small 1").otherwise("large")
    lines = spark.range(50_000).select(number.alias("line_no"), line.alias("line"), name.alias("name")).repartition(7)
    expected = lambda rows: "".join(f"{r.line or ''}\n" for r in sorted(rows, key=lambda r: r.line_no))
    rows = lines.collect()
    assert write_text_files(lines, out, "name") == [f"{out}/large", f"{out}/small_1"]
    assert Path(f"{out}/large").read_text() == expected([r for r in rows if r.name == "large"])
    assert Path(f"{out}/small_1").read_text() == expected([r for r in rows if r.name == "small 1"])
    write_text_file(lines, f"{out}/all")
    assert Path(f"{out}/all").read_text() == expected(rows)
    write_text_file(lines.limit(0), f"{out}/none")
    assert Path(f"{out}/none").read_text() == ""
    # The files of Spark's tasks are moved into place, not copied.
    assert len(moved) == 4 and all(src.rsplit("/", 1)[1].startswith("part-") for src in moved)


def test_publish_named_outputs(spark, sf0001):
    root = _scratch()
    specs = {"recheck_daily_report": OutputSpec(refresh_type="merge", merge_type="add_rows")}
    assert J.publish_outputs(spark, sf0001, root, specs) == {"recheck_daily_report": "replace"}
    assert J.publish_outputs(spark, sf0001, root, specs) == {"recheck_daily_report": "add_rows"}
    assert J.publish_outputs(spark, sf0001, root, specs, history_load=True) == {"recheck_daily_report": "replace"}
    once = J.recheck_daily_report_published(spark, sf0001).count()
    assert table.read(spark, f"{root}/recheck_daily_report").count() == once


def test_day_republication_keeps_files_of_other_months(spark, sf0001, tmp_path):
    J.recheck_report_for_done_day(spark, sf0001, out_dir=str(tmp_path))
    path = f"{tmp_path}/recheck_daily_report"
    files = [r.file for r in table.file_list(spark, path, table.latest_version(spark, path)).collect()]
    written = {}
    for f in files:
        written.setdefault(f.split("/")[1], set()).add("YEAR=2024/MONTH=06" in f)
    # One write holds the republished month alone, the other all other months.
    assert sorted(map(sorted, written.values())) == [[False], [True]]


def test_report_changes_compare_only_changed_orders(spark, sf0001):
    orders = read_table(spark, sf0001, "mmat_mncw")
    increment = read_table(spark, sf0001, "mncw_increment")
    key = lambda r: (r.mncw_comp_code, r.mncw_work_order_no)
    named = {key(r) for r in increment.select("mncw_comp_code", "mncw_work_order_no").collect()}
    every = [key(r) for r in orders.collect()]
    got = [key(r) for r in changes.changed_orders(orders, increment).collect()]
    assert sorted(map(str, got)) == sorted(str(k) for k in every if k in named)


def test_report_changes_read_changed_orders_once(spark, sf0001):
    found = J.recheck_report_changes(spark, sf0001)
    assert not [f for f in found.inputFiles() if "mmat_mncw" in f]
