"""Tests for streaming jobs across micro-batches, restarts and replays. All conversations are synthetic."""

import random
import time
from datetime import timedelta
from functools import partial
from itertools import groupby
from queue import Queue

import pytest
from pyspark.sql.types import StructType

from chattrail.models import abandonment
from chattrail.plans.blocks import with_active_block
from chattrail.plans.events import parse_events
from chattrail.session import session_options
from chattrail.sources.archive import TABLE_SCHEMAS, Archive
from chattrail.streaming import blocks, cases, layers, monitors, quality, scoring
from chattrail.streaming.block_tracker import BlockTracker
from chattrail.streaming.live import LiveChain
from tests import made_up
from tests.compare import assert_same_rows, get_data_file_mtimes, collect_rows
from tests.made_up import DAY, HOUR, at, call_message, message, step

CASE_ORDER_QUERY = """
    SELECT e.* FROM log_envelopes AS e LEFT JOIN local_times USING (source_file, line_no)
    ORDER BY ts_utc NULLS FIRST, source_file, line_no
"""


@pytest.fixture
def feed(spark, warehouse, progress):
    """Return a function that appends rows to the source table, then rebuilds and runs the streaming job."""
    source_table = warehouse.table(
        "inbox", StructType.fromDDL(TABLE_SCHEMAS["log_envelopes"])
    )

    def run_batch(build, rows, **options):
        made_up.make_dataframe(spark, rows, TABLE_SCHEMAS["log_envelopes"]).repartition(
            2
        ).write.parquet(source_table.path, mode="append")
        job = build(source_table.read_stream(), warehouse, progress, **options)
        job.catch_up()
        return job

    return run_batch


def _spy_on_columns(method, recorded_columns):
    def wrapper(df, *args):
        recorded_columns.append(set(df.columns))
        return method(df, *args)

    return wrapper


def split_into_thirds(rows):
    return [
        rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3]
        for index in range(3)
    ]


def make_batch(source_file, *messages):
    return [
        (source_file, line_no, at(0), text, None)
        for line_no, text in enumerate(messages, 1)
    ]


def feed_with_restart(feed, stopped, build, batches):
    first, second, third = batches
    feed(build, first)
    with stopped("*.done"):
        feed(build, second)
    return feed(build, third).result()


@pytest.mark.parametrize(
    ("build", "relation"),
    [(blocks.steps_and_calls, "steps_and_calls")],
)
def test_block_state_persists_across_ordered_batches(
    odd, feed, stopped, build, relation
):
    expected = odd.relation(relation)
    batches = split_into_thirds(
        collect_rows(odd.select(CASE_ORDER_QUERY, "local_times"))
    )
    assert_same_rows(
        feed_with_restart(feed, stopped, build, batches).select(*expected.column_names),
        expected,
    )


def test_event_time_expiry_across_batches(spark, feed, progress):
    idle_case_message = message(step("C"), 1, case="idle")
    feed(
        blocks.blocks_with_idle_expiry,
        make_batch(
            "1", message(step("A"), 0), message(call_message(), DAY), idle_case_message
        ),
    )
    feed(
        blocks.blocks_with_idle_expiry,
        make_batch(
            "2",
            message(call_message(), 2 * DAY),
            message(call_message(), 3 * DAY + 0.001),
        ),
    )
    job = feed(
        blocks.blocks_with_idle_expiry,
        make_batch(
            "3", message(call_message(), 3 * DAY + 1), message(step("B"), 9 * DAY)
        ),
    )
    assert collect_rows(
        job.result().orderBy("ts_utc").select("fresh_start", "active_block")
    ) == [
        (True, "A"),
        (True, "C"),
        *[(False, "A")] * 2,
        (True, "Desconocido"),
        (False, "Desconocido"),
        (True, "B"),
    ]
    assert collect_rows(
        spark.read.format("statestore").load(progress).select("key.case_id")
    ) == [("c1",)]


def test_streaming_scores_match_batch_scores(spark, odd, feed, stopped, tmp_path):
    decision_points_df = abandonment.build_decision_points(
        Archive(spark, odd.path).events()
    )
    model_path = str(tmp_path / "model")
    expected_df = abandonment.with_risk(
        abandonment.train(decision_points_df, model_path), decision_points_df
    ).select("case_id", "decided_at", "risk")
    batches = split_into_thirds(
        collect_rows(odd.select(CASE_ORDER_QUERY, "local_times"))
    )
    scores_df = feed_with_restart(
        feed,
        stopped,
        partial(scoring.abandonment_scores, model_path=model_path),
        batches,
    )
    assert_same_rows(scores_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("build", [cases.case_status, cases.case_sessions])
def test_single_case_batch_reads_and_writes_only_its_date_partition(
    feed, warehouse, build
):
    feed(
        build,
        make_batch(
            "1", *(message(step("A"), day * DAY, case=day) for day in range(20))
        ),
    )
    table = warehouse.table(build.__name__, StructType())
    other_partition_files = {
        path: path.read_bytes()
        for path in get_data_file_mtimes(table)
        if "=2025-03-17" not in str(path)
    }
    for path, content in other_partition_files.items():
        # Corrupt these files so the stream fails if it reads any other date partition.
        path.write_bytes(bytes(len(content)))
    mtimes_before = get_data_file_mtimes(table)

    job = feed(build, make_batch("2", message(call_message(), 7 * DAY + 60, case=7)))
    assert (
        len(other_partition_files) == 19
        and get_data_file_mtimes(table).keys() == mtimes_before.keys()
    )
    assert len(get_data_file_mtimes(table).items() - mtimes_before.items()) == 1
    for path, content in other_partition_files.items():
        path.write_bytes(content)
    assert_same_rows(
        job.result().select("case_id", "event_count"),
        [(str(day), 1 + (day == 7)) for day in range(20)],
    )


def test_idle_case_state_expires_and_activity_resets_ttl(spark, feed, progress):
    def get_expiry_times():
        return dict(
            collect_rows(
                BlockTracker().memory(spark, progress).select("case_id", "expires_at")
            )
        )

    idle_timeout = timedelta(seconds=1)
    feed(
        blocks.active_blocks,
        make_batch(
            "1", message(step("A"), case="gone"), message(step("A"), case="back")
        ),
        idle_limit=idle_timeout,
    )
    time.sleep(idle_timeout.total_seconds())
    feed(
        blocks.active_blocks,
        make_batch(
            "2", message(call_message(), case="back"), message(step("B"), case="busy")
        ),
        idle_limit=idle_timeout,
    )
    expiry_times_before = get_expiry_times()
    assert expiry_times_before.keys() == {"back", "busy"}
    job = feed(
        blocks.active_blocks, make_batch("3", message(call_message(), case="busy"))
    )
    assert get_expiry_times()["busy"] > expiry_times_before["busy"] + timedelta(
        hours=23
    )
    later_batches_df = (
        job.result().where("source_file > '1'").select("case_id", "active_block")
    )
    assert_same_rows(
        later_batches_df, [("back", "Desconocido"), ("busy", "B"), ("busy", "B")]
    )


def test_late_event_merges_sessions_across_midnight(feed):
    before_midnight = HOUR - 900
    feed(
        cases.case_sessions,
        make_batch(
            "1",
            message(call_message(), before_midnight),
            message(call_message(""), before_midnight + HOUR),
        ),
    )
    job = feed(
        cases.case_sessions,
        make_batch(
            "2", message(made_up.typed_input_message("hola"), before_midnight + 1800)
        ),
    )
    assert_same_rows(
        job.result(), [("c1", at(before_midnight), at(before_midnight + HOUR), 3, 1, 1)]
    )


def test_alerts_are_retracted_and_rejected_calls_are_counted(feed):
    job = feed(
        monitors.error_rate_alerts,
        make_batch(
            "1",
            *[message(call_message(""))] * 5,
            message(call_message(), None),
            message(call_message(), -3 * HOUR),
        ),
    )
    assert job.result().count() == 3
    assert job.quality.tallies() == {
        "alerts.has_time": (7, 1),
        "alerts.on_time": (6, 1),
    }
    assert (
        feed(
            monitors.error_rate_alerts, make_batch("2", *[message(call_message())] * 6)
        )
        .result()
        .isEmpty()
    )


def test_pipeline_recovers_from_interruption_and_reads_incrementally(
    warehouse, progress, land, stopped, tmp_path
):
    land("bot-executor-1", message(call_message(), 20), None, message("charla"))
    land("other-service", message(step("X"), 15))
    landing_dir = land("bot-executor-2", message(step("A"), 10))
    with stopped("enriched/receipts/*.done"):
        layers.run_pipeline(landing_dir, warehouse, progress, files_per_batch=1)
    land(
        "bot-executor-3",
        message(call_message(), DAY),
        None,
        message("charla"),
        message(made_up.typed_input_message("hola"), None),
    )

    assert layers.run_pipeline(landing_dir, warehouse, progress) == {
        "bronze.valid_message": (4, 1),
        "bronze.has_source_file": (4, 0),
        "silver.has_case_id": (4, 1),
        "silver.has_event_type": (3, 1),
        "gold.has_case_id": (3, 0),
    }
    assert set(layers.run_pipeline(landing_dir, warehouse, progress).values()) == {
        (0, 0)
    }
    assert [
        table.read().count()
        for table in (warehouse.bronze, warehouse.parsed, warehouse.enriched)
    ] == [8, 4, 4]
    assert_same_rows(
        warehouse.facts.read().select("Bloque", "dia_real"),
        [("A", "2025-03-10")] * 2 + [("A", "2025-03-11")],
    )
    for partition_template in (
        "bronze/Dia_Real={}",
        "facts/dia_real={}",
        "enriched_events/dia_real={}/event_type=integration",
    ):
        assert (
            tmp_path / "warehouse" / partition_template.format("2025-03-11")
        ).is_dir()


@pytest.mark.parametrize("files_per_batch", [1, 200])
def test_line_numbers_are_preserved_across_input_splits(
    spark, warehouse, progress, land, stopped, tmp_path, files_per_batch
):
    landing_dir = land("bot-executor-1", message(step("1")))
    line_numbers = range(1, 601)
    lines = (
        made_up.envelope_text([message(step(line_no) if line_no % 5 else "charla")])
        for line_no in line_numbers
    )
    lines_with_blanks = (
        line if line_no % 7 else "\n" for line_no, line in zip(line_numbers, lines)
    )
    (tmp_path / "landing/bot-executor-2").write_text("".join(lines_with_blanks))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        with stopped("bronze/receipts/*.staged", nth=1 + (files_per_batch == 1)):
            layers.run_pipeline(landing_dir, warehouse, progress, files_per_batch)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "15000"}):
        layers.run_pipeline(landing_dir, warehouse, progress, files_per_batch)
        one_step_df = blocks.build_one_step_stream(
            landing_dir, warehouse, f"{progress}/light", files_per_batch
        ).final_rows()
    assert_same_rows(
        warehouse.bronze.read().select("line_no"),
        [(n,) for n in (1, *line_numbers) if n % 7],
    )
    expected_steps = [(n, str(n)) for n in (1, *line_numbers) if n % 7 and n % 5]
    for events_df in (warehouse.parsed.read(), warehouse.enriched.read(), one_step_df):
        assert_same_rows(events_df.select("line_no", "nav_bloque"), expected_steps)


def test_backlog_enrichment_commits_per_day_and_resumes_after_interruption(
    warehouse, progress, land, stopped
):
    navigation_messages = (
        message(step("A"), None),
        message(step("B"), DAY + 1),
        message(step("C"), 0, case="c2"),
    )
    call_messages = (
        message(call_message(), day * DAY, case_id)
        for day in (3, 2, 1, 0)
        for case_id in ("c1", "c2", "c3")
    )
    for layer in layers.chain(
        land("bot-executor-1", *call_messages, *navigation_messages),
        warehouse,
        progress,
    )[:2]:
        layer.catch_up()
    with stopped("enriched/receipts/*.staged", nth=3):
        layers.enrich(warehouse, progress, bytes_per_step=1).catch_up()
    committed_mtimes = get_data_file_mtimes(warehouse.enriched)
    assert_same_rows(
        warehouse.enriched.read().select("dia_real").distinct(),
        [(None,), ("2025-03-10",)],
    )

    layers.enrich(warehouse, progress).catch_up()
    assert committed_mtimes.items() < get_data_file_mtimes(warehouse.enriched).items()
    enriched_df = warehouse.enriched.read()
    assert_same_rows(
        enriched_df,
        with_active_block(warehouse.parsed.read()).select(*enriched_df.columns),
    )


def test_live_pipeline_ingests_new_files_automatically_and_resumes_after_restart(
    warehouse, progress, land
):
    landing_dir = land("other-service")
    report_queue = Queue()
    with LiveChain(
        landing_dir,
        warehouse,
        progress,
        timedelta(seconds=0.2),
        report=report_queue.put,
    ):
        assert set(report_queue.get(timeout=300).values()) == {(0, 0)}
        land("bot-executor-1", message(step("A"), 10), None)
        assert report_queue.get(timeout=300)["bronze.valid_message"] == (2, 1)
        assert warehouse.facts.read().count() == 1
    land("bot-executor-2", message(call_message(), 5))
    with LiveChain(landing_dir, warehouse, progress, timedelta(hours=1)) as job:
        job.catch_up()
    assert collect_rows(warehouse.facts.read().select("Bloque")) == [("A",), ("A",)]


def test_one_step_stream_limits_files_per_batch_and_keeps_running(
    warehouse, progress, land
):
    land("bot-executor-1", message(call_message(), 0), message(step("A"), 1))
    job = blocks.build_one_step_stream(
        land("bot-executor-2", message(made_up.jump_message("B"), 2)),
        warehouse,
        progress,
        files_per_batch=1,
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        land("bot-executor-3", message(call_message(), 3))
        query.processAllAvailable()
        # Each line is read once, although both the tracker and the table need it.
        assert [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ] == [2, 1, 1]
    finally:
        query.stop()
    assert collect_rows(job.result().orderBy("ts_utc").select("active_block")) == [
        ("Unknown",),
        ("A",),
        ("A",),
    ]


def test_quality_checks_use_all_cores_with_few_input_files(spark, feed, warehouse):
    num_cores = spark.sparkContext.defaultParallelism
    job = feed(
        quality.quality_counts, make_batch("1", *[message(step("A"))] * 40 * num_cores)
    )
    assert_same_rows(
        job.result().select("rows_checked", "rows_failed"), [(40 * num_cores, 0)] * 5
    )
    assert (
        len(get_data_file_mtimes(warehouse.table("checked_events", StructType())))
        == num_cores
    )


def test_backlog_ingestion_does_not_compact_file_source_log(
    warehouse, progress, land, tmp_path
):
    for file_index in range(10):
        landing_dir = land(f"bot-executor-{file_index}", message(step("A")))
    assert (
        layers.ingest(landing_dir, warehouse, progress, files_per_batch=1)
        .final_rows()
        .count()
        == 10
    )
    assert {
        path.name for path in tmp_path.glob("progress/bronze/sources/0/[0-9]*")
    } == set("0123456789")


def test_event_time_expiry_handles_pre_epoch_timestamps_without_pandas_state(
    spark, feed, progress
):
    start_offset = -60 * 365 * DAY
    active_case_messages = message(step("A"), start_offset), message(
        call_message(), start_offset + DAY
    )
    expired_case_messages = message(
        step("B"), start_offset - 0.001, case="c2"
    ), message(call_message(), start_offset + DAY, case="c2")
    feed(
        blocks.blocks_with_idle_expiry,
        make_batch("1", *active_case_messages, *expired_case_messages),
    )
    call_messages = (
        message(call_message(), start_offset + 2 * DAY, case_id)
        for case_id in ("c1", "c2")
    )
    second_batch_df = (
        feed(blocks.blocks_with_idle_expiry, make_batch("2", *call_messages))
        .result()
        .where("source_file = '2'")
    )
    assert_same_rows(
        second_batch_df.select("case_id", "fresh_start", "active_block"),
        [("c1", False, "A"), ("c2", False, "Desconocido")],
    )
    assert (
        "Pandas"
        not in spark.read.format("state-metadata").load(progress).first().operatorName
    )


@pytest.mark.parametrize(("blanks", "is_small"), [(3, True), (30_000, False)])
def test_small_batch_is_ingested_in_at_most_two_spark_jobs(
    spark, warehouse, progress, land, tmp_path, blanks, is_small
):
    landing_dir = land("bot-executor-1", message(step("A")))
    line = made_up.envelope_text([message(step("B"))])
    (tmp_path / "landing/bot-executor-2").write_text(line + "\n" * blanks + line)
    for file_index in range(3, 43):
        land(f"bot-executor-{file_index}", message(step("C")))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        with layers.ingest(landing_dir, warehouse, progress).running() as query:
            query.awaitTermination()
    assert_same_rows(
        warehouse.bronze.read().select("line_no"), [*[(1,)] * 42, (blanks + 2,)]
    )
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 2
    ) == is_small


def test_case_is_scored_once_from_prior_signals_without_state_store(
    spark, feed, tmp_path
):
    first_messages = (
        message(step("A"), 0),
        message(made_up.typed_input_message("hola"), 1, case="c2"),
        message(step("B"), 2, case="c2"),
    )
    second_messages = (
        message(made_up.typed_input_message("pagar"), 3),
        message(made_up.CLOSING, 4),
        message(made_up.typed_input_message("no"), 5, case="c2"),
    )
    decision_points_df = abandonment.build_decision_points(
        parse_events(made_up.lines(spark, first_messages + second_messages))
    )
    model_path = f"{tmp_path}/model"
    expected_df = abandonment.with_risk(
        abandonment.train(decision_points_df, model_path), decision_points_df
    ).select("case_id", "decided_at", "risk")
    feed(
        scoring.abandonment_scores,
        make_batch("1", *first_messages),
        model_path=model_path,
    )
    job = feed(
        scoring.abandonment_scores,
        make_batch("2", *second_messages),
        model_path=model_path,
    )
    assert_same_rows(job.result().select(*expected_df.columns), expected_df)
    assert not (tmp_path / "progress/state").exists()


def test_bucketed_state_tracks_active_block_per_case(spark, feed, progress):
    case_ids = [str(index) for index in range(3000)]
    feed(
        blocks.active_blocks,
        make_batch(
            "1", *(message(step(case_id), case=case_id) for case_id in case_ids)
        ),
    )
    job = feed(
        blocks.active_blocks,
        make_batch(
            "2",
            *(message(call_message(), 1, case=case_id) for case_id in case_ids[::2]),
        ),
    )
    assert_same_rows(
        job.result().select("case_id", "active_block"),
        [(case_id, case_id) for case_id in case_ids + case_ids[::2]],
    )
    state_df = BlockTracker().memory(spark, progress)
    assert_same_rows(
        state_df.groupBy("expires_at").count().select("count"), [(1500,), (1500,)]
    )
    assert spark.read.format("statestore").load(progress).count() <= 1024


@pytest.mark.parametrize(
    "build", [blocks.blocks_on_arrival, blocks.blocks_with_idle_expiry]
)
def test_tracker_reads_each_source_row_once(spark, warehouse, progress, build):
    source_table = warehouse.table(
        "inbox", StructType.fromDDL(TABLE_SCHEMAS["log_envelopes"])
    )
    rows = make_batch("1", message(step("A"), 0), message(call_message(), 1))
    made_up.make_dataframe(spark, rows, TABLE_SCHEMAS["log_envelopes"]).write.parquet(
        source_table.path
    )
    with build(source_table.read_stream(), warehouse, progress).running() as query:
        query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == 2


def test_repartition_colocates_adjacent_lines_and_distributes_large_file(spark):
    events_df = spark.range(51_200).selectExpr(
        "'f' AS source_file", "id AS line_no", "id div 32 AS case_id"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        case_partitions = collect_rows(
            blocks.repartition_by_line_runs(events_df)
            .selectExpr("case_id", "spark_partition_id() AS task")
            .distinct()
        )
    assert (
        len(case_partitions) == 1600
        and len({partition_id for _, partition_id in case_partitions}) > 4
    )
