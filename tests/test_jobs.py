"""Tests for the outputs and side effects of batch jobs and the CLI. All input data is synthetic."""

import hashlib
import json
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chattrail import cli, schemas, workspace
from chattrail.jobs.audit import write_audit_sample
from chattrail.jobs.rebuild import rebuild_facts
from chattrail.jobs.repair import merge_late_events
from chattrail.jobs.upkeep import expire_and_compact_facts
from chattrail.plans.blocks import with_active_block
from chattrail.plans.bronze import to_bronze
from chattrail.plans.events import parse_events
from chattrail.plans.facts import build_facts
from chattrail.sinks.tables import Receipt
from chattrail.sources.archive import Archive
from chattrail.sources.envelopes import LandingFolder
from chattrail.streaming import layers
from chattrail.streaming.live import LiveChain
from tests import made_up
from tests.compare import assert_same_rows, get_data_file_mtimes, collect_rows
from tests.made_up import DAY, call_message, message, step


def make_events(spark, *messages):
    return parse_events(made_up.lines(spark, messages)).withColumn(
        "ingestion_timestamp", lit(made_up.START)
    )


def test_merge_late_events_rewrites_only_changed_partitions_and_is_idempotent(
    spark, warehouse, progress
):
    on_time = (
        message(step("A"), 0),
        message(call_message(), DAY),
        message(step("C"), 2 * DAY),
    )
    events = make_events(spark, *on_time, message(step("B"), 1))
    table = warehouse.enriched
    table.replace(with_active_block(events.where("line_no < 4")))
    last_day_mtimes = get_data_file_mtimes(table, "dia_real=2025-03-12")

    changes = merge_late_events(
        table, events.where("line_no = 4"), Receipt(progress, "first")
    )
    assert_same_rows(
        changes.select("line_no", "change", "old_block", "new_block"),
        [(4, "insert", None, "B"), (2, "update", "A", "B")],
    )
    assert_same_rows(
        table.read(), with_active_block(events).select(*schemas.ENRICHED.names)
    )
    assert (
        last_day_mtimes
        and get_data_file_mtimes(table, "dia_real=2025-03-12") == last_day_mtimes
    )

    merged_mtimes = get_data_file_mtimes(table)
    assert merge_late_events(
        table, events.where("line_no = 4"), Receipt(progress, "second")
    ).isEmpty()
    assert get_data_file_mtimes(table) == merged_mtimes


def test_audit_sample_includes_all_events_of_sampled_cases(spark, warehouse):
    events = make_events(
        spark, *(message(step("A"), case=case) for case in "aaabbcccc")
    )
    sampled_cases, review_table = write_audit_sample(events, warehouse, size=2)
    assert collect_rows(sampled_cases.select("weight")) == [(1.5,), (1.5,)]
    assert_same_rows(
        review_table.read().groupBy("case_id").count(),
        collect_rows(sampled_cases.select("case_id", "event_count")),
    )


def test_streaming_file_sink_table_rejects_batch_writes(warehouse):
    Path(warehouse.bronze.path, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="streaming file sink"):
        warehouse.bronze.append(warehouse.bronze.read())


def test_replace_rejects_directory_with_unrelated_files(warehouse):
    unrelated_file = Path(warehouse.facts.path, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    with pytest.raises(ValueError, match="not part of this table"):
        warehouse.facts.replace(warehouse.facts.read())
    assert unrelated_file.exists()


def test_pipeline_rejects_rebuilt_warehouse_before_writing(warehouse, progress, land):
    landing = land("bot-executor-1", message(step("A")))
    rebuild_facts(landing, warehouse)
    with pytest.raises(ValueError, match="filled by batch jobs"):
        layers.run_pipeline(landing, warehouse, progress)
    assert warehouse.facts.read().count() == 1 and not get_data_file_mtimes(
        warehouse.bronze
    )


def test_streaming_warehouse_rejects_jobs_that_would_duplicate_facts(
    spark, warehouse, progress, land
):
    landing = land("bot-executor-1", message(step("A")), message(call_message(), 2))
    layers.run_pipeline(landing, warehouse, progress)
    mtimes_before = get_data_file_mtimes(warehouse.enriched) | get_data_file_mtimes(
        warehouse.facts
    )
    with pytest.raises(ValueError, match="a stream reads"):
        merge_late_events(
            warehouse.enriched,
            make_events(spark, message(step("B"), 1)),
            Receipt(progress, "repair"),
        )
    with pytest.raises(ValueError, match="filled by stream"):
        rebuild_facts(landing, warehouse)
    with pytest.raises(ValueError, match="filled by stream"):
        layers.run_pipeline(landing, warehouse, f"{progress}-anew")
    layers.run_pipeline(landing, warehouse, progress)
    assert (
        get_data_file_mtimes(warehouse.enriched) | get_data_file_mtimes(warehouse.facts)
        == mtimes_before
    )


def test_upkeep_compacts_closed_partitions_and_recovers_from_interruption(
    spark, warehouse, tmp_path, stopped
):
    blocks = [hashlib.sha512(bytes(n)).hexdigest() for n in range(900)]
    messages = (
        message(step(block), seconds)
        for block in blocks
        for seconds in (0, DAY, 2 * DAY, None)
    )
    facts = workspace.stored(build_facts(make_events(spark, *messages)))
    target_bytes = 100_000
    for bucket in range(4):
        warehouse.facts.append(
            facts.where(f"least(pmod(hash(Bloque), 100), 3) = {bucket}")
        )
    open_day_mtimes = get_data_file_mtimes(warehouse.facts, "dia_real=2025-03-12")
    initial_file_count = len(get_data_file_mtimes(warehouse.facts))

    with stopped("_retired/*/*/*/*.parquet", nth=2):
        expire_and_compact_facts(
            warehouse.facts, "2025-03-11", "2025-03-12", target_bytes
        )
    expire_and_compact_facts(warehouse.facts, "2025-03-11", "2025-03-12", target_bytes)
    compacted_mtimes = get_data_file_mtimes(warehouse.facts)
    assert_same_rows(
        warehouse.facts.read(), facts.where("dia_real IS DISTINCT FROM '2025-03-10'")
    )
    assert open_day_mtimes.items() < compacted_mtimes.items()
    file_sizes = sorted(
        path.stat().st_size
        for path in get_data_file_mtimes(warehouse.facts, "dia_real=2025-03-11")
    )
    assert (
        len(file_sizes) > 2
        and target_bytes / 4 <= file_sizes[1]
        and file_sizes[-1] <= 2 * target_bytes
    )
    assert len(
        list(tmp_path.glob("warehouse/_retired/**/*.parquet"))
    ) == initial_file_count - len(open_day_mtimes)

    expire_and_compact_facts(warehouse.facts, "2025-03-11", "2025-03-12", target_bytes)
    assert get_data_file_mtimes(warehouse.facts) == compacted_mtimes


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = workspace.RollingCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    second_df = checkpoint.store(first_df.where("id > 0"))
    assert second_df.count() == 2 and not any(
        Path(file.removeprefix("file://")).exists() for file in first_df.inputFiles()
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = workspace.stored(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_job(job, source, target, *extra_args):
        input_args = ["--input", str(tmp_path / source)] if source else []
        cli.main([job, *input_args, "--output", str(tmp_path / target), *extra_args])
        return json.loads(capsys.readouterr().out)

    (tmp_path / "in").mkdir()
    return run_job


def test_cli_rebuild_overwrites_fact_table(run, tmp_path, warehouse):
    (tmp_path / "in/bot-executor-1").write_text(
        made_up.envelope_text([message(step("A"), DAY), None])
    )
    (tmp_path / "in/canary").write_text(made_up.envelope_text([message(step("B"))]))
    assert run("rebuild", "in", "warehouse")["bronze.valid_message"] == {
        "checked": 2,
        "failed": 1,
    }
    assert run("rebuild", "in", "warehouse", "--name-filter", "can*")[
        "gold.has_case_id"
    ] == {"checked": 1, "failed": 0}
    assert collect_rows(warehouse.facts.read().select("Bloque")) == [("B",)]
    assert run("quarantine", "in", "warehouse") == {"no_message": 1}


def test_cli_readable_tooltips_flag_formats_responses(run, tmp_path, warehouse):
    (tmp_path / "in/bot-executor-1").write_text(
        made_up.envelope_text([message(step("A")), message(call_message('{"a":1}'))])
    )
    run("rebuild", "in", "warehouse", "--readable-tooltips")
    assert_same_rows(
        warehouse.facts.read().select("Response", "Response_Tooltip"),
        [(None, None), ('{"a":1}', "a: 1")],
    )


def test_cli_settle_corrects_facts_only_for_requested_days(
    run, tmp_path, warehouse, progress
):
    on_time = [
        message(step("A"), 0),
        message(call_message(), DAY),
        message(call_message(), 2 * DAY),
    ]
    (tmp_path / "in/bot-executor-1").write_text(made_up.envelope_text(on_time))
    run("chain", "in", "warehouse", "--progress", progress)
    (tmp_path / "in/bot-executor-2").write_text(
        made_up.envelope_text([message(step("B"), 1)])
    )
    mtimes_before = get_data_file_mtimes(warehouse.facts, "dia_real=2025-03-12")
    run(
        "settle",
        "in",
        "warehouse",
        "--progress",
        progress,
        "--days",
        "2025-03-20",
        "2025-03-11",
        "2025-03-11",
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(warehouse.facts, "dia_real=2025-03-12")
        == mtimes_before
    )
    expected = [
        ("2025-03-10", "A"),
        ("2025-03-10", "B"),
        ("2025-03-11", "B"),
        ("2025-03-12", "A"),
    ]
    assert_same_rows(warehouse.facts.read().select("dia_real", "Bloque"), expected)


def test_cli_pipeline_resumes_after_user_erasure_and_upkeep(
    run, tmp_path, warehouse, progress, stopped
):
    user_messages = [
        message(step("A"), userId="u-1"),
        message(call_message(), None),
        message(step("B"), case=0, userId="u-1"),
    ]
    other_messages = [
        message(step("C"), case=0),
        message(step("D"), DAY, case="c2", userId="u-10"),
    ]
    (tmp_path / "in/bot-executor-1").write_text(
        made_up.envelope_text(
            [*user_messages, *other_messages, user_messages[0][:-1], "u-1 said"]
        )
    )
    (tmp_path / "users.txt").write_text("u-1\nu-2\n")
    run("chain", "in", "warehouse", "--progress", progress)
    mtimes_before = get_data_file_mtimes(warehouse.parsed, "dia_real=2025-03-11")

    with stopped("parsed_events/*/*/*.parquet", nth=2):
        run("erase", "users.txt", "warehouse")
    assert run("erase", "users.txt", "warehouse") == {
        "bronze": 4,
        "parsed": 0,
        "enriched": 0,
        "fact": 0,
    }
    assert (
        mtimes_before
        and get_data_file_mtimes(warehouse.parsed, "dia_real=2025-03-11")
        == mtimes_before
    )
    files = filter(Path.is_file, tmp_path.glob("warehouse/**/*.parquet"))
    stored_rows = [pq.ParquetFile(path).read().to_pylist() for path in files]
    assert "u-10" in str(stored_rows) and not re.search(
        "[\"']u-1[\"']", str(stored_rows)
    )

    assert (
        run(
            "upkeep",
            None,
            "warehouse",
            "--keep-from",
            "2025-03-11",
            "--open-from",
            "2025-03-12",
        )["dropped"]
        == 1
    )
    (tmp_path / "in/bot-executor-2").write_text(
        made_up.envelope_text([message(call_message(), DAY + 1, case="c2")])
    )
    run("chain", "in", "warehouse", "--progress", progress)
    assert collect_rows(warehouse.facts.read().select("Bloque")) == [("D",), ("D",)]
    assert [
        table.read().count()
        for table in (warehouse.bronze, warehouse.parsed, warehouse.enriched)
    ] == [4, 3, 3]


def test_cli_live_pipeline_reports_metrics_while_running(
    run, tmp_path, progress, monkeypatch, capsys
):
    def wait_for_one_report(job):
        job.catch_up()
        reports.extend(map(json.loads, capsys.readouterr().out.splitlines()))
        monkeypatch.undo()

    reports = []
    (tmp_path / "in/bot-executor-1").write_text(
        made_up.envelope_text([message(step("A")), None])
    )
    monkeypatch.setattr(LiveChain, "wait", wait_for_one_report)
    final_report = run(
        "chain", "in", "warehouse", "--progress", progress, "--every", "1 minute"
    )
    assert reports == [final_report] and final_report["bronze.valid_message"] == {
        "checked": 2,
        "failed": 1,
    }


def test_cli_trains_saves_and_applies_models(
    run, spark, odd, tmp_path, warehouse, progress
):
    warehouse.bronze.replace(to_bronze(Archive(spark, odd.path).table("log_envelopes")))
    warehouse.parsed.replace(parse_events(warehouse.bronze.read().drop("Dia_Real")))
    model_paths = {
        model_type: run("train", "warehouse", f"models/{model_type}", model_type)[
            "saved_to"
        ]
        for model_type in ("abandonment", "routing")
    }

    run(
        "score",
        "warehouse",
        "out",
        "--model",
        model_paths["abandonment"],
        "--progress",
        progress,
    )
    cases_with_user_input_sql = "SELECT DISTINCT case_id FROM full_events WHERE var_emisor LIKE 'Usuario%' AND ts_utc IS NOT NULL"
    scores = spark.read.parquet(str(tmp_path / "out/abandonment_scores")).where(
        "risk BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scores.select("case_id"), odd.select(cases_with_user_input_sql, "full_events")
    )
    (tmp_path / "in/typed.txt").write_text("quiero pagar\n")
    output_path = run("route", "in", "out", "--model", model_paths["routing"])[
        "written_to"
    ]
    assert spark.read.parquet(output_path).dropna().count() == 1


def test_cli_standalone_stream_reads_bronze_table(
    run, spark, tmp_path, warehouse, progress
):
    landing_file = tmp_path / "in/bot-executor-1"
    landing_file.write_text(
        made_up.envelope_text(
            [message(call_message(), 0), message(call_message(), -DAY)]
        )
    )
    os.utime(landing_file, (0, made_up.at(60).timestamp()))
    layers.ingest(
        LandingFolder(spark, str(landing_file.parent)), warehouse, progress
    ).catch_up()
    counts = run(
        "stream", "warehouse", "warehouse", "error-rate-alerts", "--progress", progress
    )
    assert counts["alerts.on_time"] == {"checked": 2, "failed": 1}


def test_cli_runs_named_query_and_rejects_unknown_name(run, spark, odd):
    output_path = run("query", odd.path, "out", "parsing.engine_errors")["written_to"]
    assert_same_rows(spark.read.parquet(output_path), odd.relation("engine_errors"))
    with pytest.raises(SystemExit):
        run("query", odd.path, "out", "parsing.no_such_query")


def test_cli_runs_legacy_pipeline(run, tmp_path):
    (tmp_path / "in/a.txt").write_text(
        "\n".join([message(step("A")), message(made_up.typed_input_message("hola"))])
    )
    assert run("export", "in", "exports") == {"1_Navegacion": 1, "3_Mensajes": 1}
    assert run("master", "exports", "out") == {"rows_written": 1}
    assert run("backfill", "exports", "warehouse") == {"ok": 1, "ignored": 1}
