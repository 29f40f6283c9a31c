"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from chattrail import schemas
from chattrail.analytics import cases
from chattrail.plans.bronze import to_bronze
from chattrail.plans.events import is_failed_call, parse_events
from chattrail.plans.reassembly import reassemble_records
from chattrail.session import session_options
from chattrail.sources.archive import TABLE_SCHEMAS, Archive
from chattrail.sources.text_logs import read_text_logs
from tests import made_up

# Methods with more bytes of bytecode than this are interpreted by the JVM instead of JIT-compiled.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def events(spark, sample):
    return parse_events(Archive(spark, sample.path).table("log_envelopes"))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_parses_each_json_once_without_shuffle_or_python_udfs(events, plan_of):
    plan = plan_of(
        events.where(is_failed_call())
        .where("dia_real > '2025'")
        .select("case_id", "int_motivo_error")
    )
    assert plan.count("from_json(") == plan.count("parseJson(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<message:string>" in plan


def test_filters_after_parsing_are_pushed_down_to_scan(warehouse, plan_of):
    warehouse.bronze.append(
        to_bronze(
            made_up.make_dataframe(
                warehouse.spark, [("f", 1)], TABLE_SCHEMAS["log_envelopes"]
            )
        )
    )
    events = parse_events(warehouse.bronze.read().withColumnRenamed("Dia_Real", "day"))
    plan = plan_of(
        events.where("day = '2025-03-04' AND source_file = 'f'").where(is_failed_call())
    )
    assert re.search(r"PartitionFilters: .*Dia_Real#\d+ = 2025-03-04", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(source_file,f\)", plan)
    assert plan.count("from_json(") == 1


def test_text_sources_are_scanned_at_most_once_after_materialization(
    spark, sample, tmp_path, plan_of
):
    plan = plan_of(
        reassemble_records(Archive(spark, sample.path).table("text_log_lines"))
    )
    assert plan.count("text_log_lines.parquet") == 1
    (tmp_path / "a.txt").write_text("a line")
    assert not re.search(
        "Scan text|Python", plan_of(read_text_logs(spark, str(tmp_path)))
    )


def test_unused_columns_are_pruned(events, plan_of):
    assert not re.search(
        "regexp|RLIKE|parseJson", plan_of(events.select("case_id", "event_type"))
    )


def test_codegen_for_all_columns_stays_below_huge_method_limit(spark, events, plan_of):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = plan_of(
            events.select(*set(schemas.PARSED.names) & set(events.columns)), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < HUGE_METHOD_LIMIT
    )


def test_case_summaries_shuffle_once_after_partial_aggregation(events, plan_of):
    plan = plan_of(cases.case_summaries(events), "simple")
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan


def test_audit_sample_applies_window_group_limit_before_shuffle(events, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(cases.sample_cases_for_audit(cases.case_summaries(events)), "simple"),
    )
