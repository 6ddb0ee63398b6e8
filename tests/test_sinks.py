"""Writes to catalog tables, folders and topics, read back."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boletim.operators.levels import drop_header_rows
from boletim.plans import maintenance
from boletim.plans.ingest import (
    append_panel_lines,
    append_load_log,
    ingest_audit_per_file,
    ingest_by_municipality,
    ingest_panel_files,
    validated_ingest,
)
from boletim.plans.publish import PublishTargets, print_state_report, publish_national_cards
from boletim.schema import PANEL_COLUMNS
from boletim.sinks.tables import partition_names
from boletim.sources.panel import read_panel, table_path
from tests.fixtures import lines_frame, write_files


def fresh_db(spark):
    name = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_ingest_creates_partitioned_table_and_rerun_replaces(spark):
    db = fresh_db(spark)
    table = f"{db}.mainCovid"
    lines = lines_frame(spark)
    loaded = ingest_panel_files(spark, lines, table)
    assert loaded.count() == 10
    assert loaded.columns[-1] == "coduf"
    parts = sorted(r[0] for r in partition_names(spark, table).collect())
    assert parts == [
        "coduf=11",
        "coduf=41",
        "coduf=42",
        "coduf=76",
        "coduf=__HIVE_DEFAULT_PARTITION__",
    ]
    again = ingest_panel_files(spark, lines, table)
    assert again.count() == 10
    ddl = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    assert "USING orc" in ddl and "snappy" in ddl and "PARTITIONED BY (coduf)" in ddl


def test_ingest_writes_few_files_per_partition(spark, small_dir):
    db = fresh_db(spark)
    table = f"{db}.byMun"
    lines = spark.read.parquet(table_path(small_dir, "panel_lines"))
    ingest_by_municipality(spark, lines, table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    root = location.replace("file:", "")
    counts = [
        len([f for f in os.listdir(os.path.join(root, d)) if not f.startswith((".", "_"))])
        for d in os.listdir(root)
        if d.startswith("codmun=")
    ]
    assert counts and max(counts) <= 2


def test_ingest_by_municipality(spark):
    db = fresh_db(spark)
    table = f"{db}.byMun"
    loaded = ingest_by_municipality(spark, lines_frame(spark), table)
    assert loaded.columns[-1] == "codmun"
    assert dict(loaded.dtypes)["data"] == "date"
    parts = sorted(r[0] for r in partition_names(spark, table).collect())
    assert parts == ["codmun=110000", "codmun=110001", "codmun=__HIVE_DEFAULT_PARTITION__"]


def test_purge_keeps_every_non_header_row_and_drops_backup(spark, odd_dir):
    db = fresh_db(spark)
    table = f"{db}.panel"
    panel = read_panel(spark, table_path(odd_dir, "daily_panel"))
    panel.write.saveAsTable(table)
    expected = drop_header_rows(panel).count()
    purged = maintenance.purge_header_rows(spark, table)
    assert purged.count() == expected
    assert [t.name for t in spark.catalog.listTables(db) if "backup" in t.name] == []


def test_dedupe_in_place_is_idempotent(spark, odd_dir):
    db = fresh_db(spark)
    table = f"{db}.panel"
    panel = read_panel(spark, table_path(odd_dir, "daily_panel"))
    panel.write.saveAsTable(table)
    once = maintenance.dedupe_table(spark, table).count()
    assert once == panel.distinct().count()
    assert maintenance.dedupe_table(spark, table).count() == once


def test_profile_written_next_to_table(spark, odd_dir):
    db = fresh_db(spark)
    read_panel(spark, table_path(odd_dir, "daily_panel")).write.saveAsTable(f"{db}.panel")
    profile = maintenance.profile_table(spark, f"{db}.panel")
    assert spark.catalog.tableExists(f"{db}.panel_profile")
    assert profile.count() == len(PANEL_COLUMNS)


def test_upsert_release_is_atomic_swap_and_repeatable(spark, small_dir):
    db = fresh_db(spark)
    table = f"{db}.panel"
    read_panel(spark, table_path(small_dir, "daily_panel")).write.saveAsTable(table)
    lines = spark.read.parquet(table_path(small_dir, "panel_lines"))
    first = Counter(map(tuple, maintenance.upsert_release(spark, table, lines).collect()))
    second = Counter(map(tuple, maintenance.upsert_release(spark, table, lines).collect()))
    assert first == second
    names = [t.name for t in spark.catalog.listTables(db)]
    assert names == ["panel"]


def test_upsert_keeps_the_layout_that_an_ingest_needs(spark, small_dir):
    table = f"{fresh_db(spark)}.mainPanel"
    lines = spark.read.parquet(table_path(small_dir, "panel_lines"))
    before = ingest_panel_files(spark, lines, table)
    columns, rows = before.columns, before.count()
    assert maintenance.upsert_release(spark, table, lines).columns == columns
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert "orc" in detail["Provider"].lower() and spark.sql(f"SHOW PARTITIONS {table}").count() > 1
    assert ingest_panel_files(spark, lines, table).count() == rows


def test_replace_one_date_partition_leaves_other_files(spark, small_dir, tmp_path):
    db = fresh_db(spark)
    table = f"{db}.byDate"
    panel = read_panel(spark, table_path(small_dir, "daily_panel"))
    others = [c for c in PANEL_COLUMNS if c != "data"]
    panel.select(*others, "data").write.partitionBy("data").saveAsTable(table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    root = location.replace("file:", "")

    def files_of(day):
        folder = os.path.join(root, f"data={day}")
        return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}

    untouched = files_of("2020-08-01")
    lines = spark.read.parquet(table_path(small_dir, "panel_lines"))
    result = maintenance.replace_report_date_partition(spark, table, lines, "2020-09-01")
    assert files_of("2020-08-01") == untouched
    day = result.where(F.col("data") == "2020-09-01")
    assert day.count() > 0


def test_validated_ingest_quarantines_bad_lines(spark):
    db = fresh_db(spark)
    files = {
        "a_1.csv": [
            "regiao;estado",
            "Norte;AA;;11;;;;2022-08-07;32;300000;12000;40;300;1;;;",
            "Norte;AA;;11;;;;2022-08-07;32;300000;12000.0;40;300;1;;;",
            "Norte;AA;;11;;;;2022-02-30;32;300000;12000;40;300;1;;;",
            "Norte;AA",
            "",
        ]
    }
    loaded = validated_ingest(spark, lines_frame(spark, files), f"{db}.main", f"{db}.quarantine")
    assert loaded.count() == 1
    reasons = sorted(
        (r.line_no, r.reason) for r in spark.table(f"{db}.quarantine").collect()
    )
    assert reasons == [(3, "bad_int"), (4, "bad_date"), (5, "field_count"), (6, "blank")]


def test_audit_rows_append_to_log(spark):
    db = fresh_db(spark)
    audit = ingest_audit_per_file(lines_frame(spark))
    append_load_log(spark, audit, f"{db}.load_log")
    append_load_log(spark, audit, f"{db}.load_log")
    assert spark.table(f"{db}.load_log").count() == 4


def test_append_adds_lines_and_keeps_the_table_files(spark):
    table = f"{fresh_db(spark)}.main"
    first = ingest_panel_files(spark, lines_frame(spark), table)
    files, rows = set(first.inputFiles()), first.count()
    assert append_panel_lines(spark, lines_frame(spark), table).count() == 2 * rows
    assert files < set(spark.table(table).inputFiles())


def test_state_report_console_shows_28_rows(spark, capsys, small_dir):
    panel = read_panel(spark, table_path(small_dir, "daily_panel"))
    report = print_state_report(panel, "2020-09-20")
    out = capsys.readouterr().out
    assert report.count() == 28
    assert "only showing top 28 rows" not in out
    table_rows = [line for line in out.splitlines() if line.startswith("|")]
    assert len(table_rows) == 1 + 28


def test_history_table_partitioned_by_date(spark, small_dir):
    db = fresh_db(spark)
    panel = read_panel(spark, table_path(small_dir, "daily_panel"))
    history = maintenance.save_state_report_history(spark, panel, f"{db}.history")
    parts = partition_names(spark, f"{db}.history").count()
    assert parts == history.select("atualizacao").distinct().count()
    assert "dia" not in history.columns


def test_report_jobs_fail_on_a_schema_mismatch(spark, small_dir, tmp_path):
    from boletim.operators.quality import SchemaMismatch

    panel = read_panel(spark, table_path(small_dir, "daily_panel")).drop("casosAcumulado")
    with pytest.raises(SchemaMismatch):
        print_state_report(panel, "2020-09-20")
    with pytest.raises(SchemaMismatch):
        targets = PublishTargets("unused_table", str(tmp_path / "cards"), topic_folder=str(tmp_path / "topic"))
        publish_national_cards(spark, panel, "2020-09-20", targets)
    assert not spark.catalog.tableExists("unused_table")


@pytest.mark.parametrize("name", ["covid.main; DROP", "a b", "1x"])
def test_table_names_are_checked(spark, name):
    with pytest.raises(ValueError):
        maintenance.purge_header_rows(spark, name)


def test_staging_load_appends_typed_lines(spark, tmp_path):
    from boletim.plans.ingest import load_staging

    folder = tmp_path / "raw"
    write_files(folder)
    before = {p.name: p.read_bytes() for p in folder.iterdir()}
    db = fresh_db(spark)
    once = load_staging(spark, str(folder / "*.csv"), f"{db}.tempCovid").count()
    twice = load_staging(spark, str(folder / "*.csv"), f"{db}.tempCovid").count()
    assert once == 12 and twice == 24  # two headers and ten data rows per load
    assert {p.name: p.read_bytes() for p in folder.iterdir()} == before


def test_overwrite_filtered(spark, small_dir):
    from boletim.sinks.tables import overwrite_filtered

    db = fresh_db(spark)
    read_panel(spark, table_path(small_dir, "daily_panel")).write.saveAsTable(f"{db}.panel")
    kept = overwrite_filtered(spark, f"{db}.panel", F.col("codmun").isNull())
    assert kept.count() > 0 and kept.where(F.col("codmun").isNotNull()).count() == 0


def partitioned_panel(spark, data_dir, loads=1):
    """A main table that holds the panel, appended in several loads."""
    from boletim.schema import STORED_COLUMNS
    from boletim.sinks.tables import append_table, create_partitioned_table

    table = f"{fresh_db(spark)}.main"
    create_partitioned_table(spark, table, STORED_COLUMNS, "coduf")
    panel = read_panel(spark, table_path(data_dir, "daily_panel")).select(*STORED_COLUMNS)
    for k in range(loads):
        append_table(panel.where(F.pmod(F.hash("data"), F.lit(loads)) == k), table)
    return table


def files_by_state(spark, table):
    rows = spark.table(table).select("coduf", F.col("_metadata.file_path").alias("f")).distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r.coduf, set()).add(r.f)
    return out


def multiset(df):
    return Counter(map(tuple, df.collect()))


def test_upsert_rewrites_only_the_states_of_the_release(spark, odd_dir):
    table = partitioned_panel(spark, odd_dir)
    before, rows = files_by_state(spark, table), multiset(spark.table(table).where("coduf <> 35"))
    lines = lines_frame(spark, {"x_20200901.csv": ["Sudeste;SP;Novo;35;359999;;;2020-09-01;36;9;8;7;6;5;;;1"]})
    result = maintenance.upsert_release(spark, table, lines)
    after = files_by_state(spark, table)
    assert {k for k in after if after[k] != before.get(k)} == {35}
    assert result.where("codmun = 359999").count() == 1
    assert multiset(spark.table(table).where("coduf <> 35")) == rows


def test_a_reader_finds_each_state_before_or_after_a_rewrite(spark, odd_dir):
    import threading

    table = partitioned_panel(spark, odd_dir, loads=2)

    def states():
        found = spark.table(table).groupBy("coduf").agg(F.count("*"), F.bit_xor(F.xxhash64("*")), F.sum(F.hash("*").cast("long")))
        return {r[0]: tuple(r) for r in found.collect()}

    versions, seen, done = [states()], [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(states())

    reader = threading.Thread(target=read)
    reader.start()
    try:
        lines = spark.read.parquet(table_path(odd_dir, "panel_lines"))
        maintenance.dedupe_table(spark, table)
        versions.append(states())
        maintenance.purge_header_rows(spark, table)
        versions.append(states())
        maintenance.upsert_release(spark, table, lines)
        versions.append(states())
    finally:
        done.set()
        reader.join()
    assert len(seen) > 2 and all(a != b for a, b in zip(versions, versions[1:]))
    allowed = {(state, row) for version in versions for state, row in version.items()}
    assert all(set(version.items()) <= allowed and len(version) >= len(versions[-1]) - 1 for version in seen)


def test_compaction_leaves_few_sorted_files_and_a_second_run_rewrites_none(spark, odd_dir):
    from boletim.sinks.tables import append_table

    table = partitioned_panel(spark, odd_dir, loads=5)
    one = spark.table(table).where("coduf = 11").limit(1)
    rows, before = multiset(spark.table(table)), files_by_state(spark, table)
    assert max(map(len, before.values())) > 3
    assert multiset(maintenance.compact_main_table(spark, table)) == rows
    after = files_by_state(spark, table)
    for state, files in before.items():
        assert len(after[state]) < len(files) if len(files) > 3 else after[state] == files
    maintenance.compact_main_table(spark, table)
    assert files_by_state(spark, table) == after
    append_table(one, table)
    assert multiset(spark.table(table)).total() == rows.total() + 1


def test_a_partition_can_lose_all_its_rows_and_gain_new_ones(spark):
    from boletim.sinks.tables import overwrite_filtered, switch_partitions

    table = f"{fresh_db(spark)}.t"
    rows = spark.createDataFrame([(1, "é/a b"), (2, "x=1"), (3, None)], "n int, k string")
    rows.write.partitionBy("k").saveAsTable(table)
    assert [r.n for r in overwrite_filtered(spark, table, F.col("n") == 2).collect()] == [2]
    new = spark.createDataFrame([(5, "é/a b"), (6, "new é%")], "n int, k string")
    switch_partitions(spark, table, new, ["é/a b", "new é%"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(2, "x=1"), (5, "é/a b"), (6, "new é%")]
    with pytest.raises(ValueError, match="not to be touched"):
        switch_partitions(spark, table, new, ["x=1"])
    assert spark.table(table).count() == 3


def test_main_tables_keep_bloom_filters_of_municipality_codes(spark, odd_dir):
    table = partitioned_panel(spark, odd_dir)
    assert "'orc.bloom.filter.columns' = 'codmun'" in spark.sql(f"SHOW CREATE TABLE {table}").first()[0]


def test_the_latest_date_comes_from_the_partitions(spark, small_dir, tmp_path):
    from boletim.plans.publish import publish_latest_cards
    from boletim.sinks.tables import switch_partitions

    table = f"{fresh_db(spark)}.by_date"
    panel = read_panel(spark, table_path(small_dir, "daily_panel"))
    maintenance.save_by_date(panel, table, "data", ["coduf"])
    days = sorted(r[0] for r in panel.where("data rlike '^2020'").select("data").distinct().collect())
    assert maintenance.latest_stored_date(spark, table) == days[-1]
    switch_partitions(spark, table, spark.table(table).limit(0), [days[-1]])
    assert maintenance.latest_stored_date(spark, table) == days[-2]
    targets = PublishTargets(f"{fresh_db(spark)}.cards", str(tmp_path / "cards"), topic_folder=str(tmp_path / "topic"))
    assert publish_latest_cards(spark, table, targets, console=False).count() >= 1
    assert (tmp_path / "cards" / days[-2]).exists()


def test_writes_count_their_rows(spark, tmp_path):
    from boletim.plans.publish import counted_write

    assert counted_write(spark.range(7), lambda rows: rows.write.parquet(str(tmp_path / "x"))) == 7


def table_loaded_twice(spark):
    """A main table that holds every row of the fixture files twice."""
    table = f"{fresh_db(spark)}.main"
    ingest_panel_files(spark, lines_frame(spark), table)
    append_panel_lines(spark, lines_frame(spark), table)
    return table


@pytest.mark.parametrize("job", ["dedupe", "upsert"])
def test_a_rewrite_shuffles_its_rows_once(spark, job, monkeypatch):
    from boletim.sinks import tables

    table, plans, switch = table_loaded_twice(spark), [], tables.switch_partitions

    def recorded(session, name, rows, touched):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        switch(session, name, rows, touched)

    monkeypatch.setattr(tables, "switch_partitions", recorded)
    rows = multiset(spark.table(table).distinct())
    if job == "dedupe":
        assert multiset(maintenance.dedupe_table(spark, table)) == rows
    else:
        assert multiset(maintenance.upsert_release(spark, table, lines_frame(spark))) == rows
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_repeats_are_found_without_shuffling_whole_rows(spark, monkeypatch):
    plans = []

    def recorded(session, name, changed, *_):
        plans.append(changed._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(maintenance, "rewrite_where", recorded)
    maintenance.dedupe_table(spark, table_loaded_twice(spark))
    (exchange,) = [line for line in plans[0].splitlines() if "Exchange" in line]
    assert "coduf" in exchange and "municipio" not in exchange
