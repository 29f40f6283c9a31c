"""Tests for reading and exporting text logs. All test data is synthetic, and some is deliberately corrupt."""

import csv
import logging
import random

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, spark_partition_id

from chattrail import schemas
from chattrail.functions.times import parse_legacy_timestamp, utc_text
from chattrail.functions.tooltips import tooltip
from chattrail.jobs.exports import build_master, export_categories, export_text_logs
from chattrail.plans import legacy
from chattrail.plans.reassembly import reassemble_records
from chattrail.session import session_options
from chattrail.sinks.csv import overwrite_part_files
from chattrail.sources.archive import TABLE_SCHEMAS
from chattrail.sources.text_logs import read_text_logs
from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import assign, call_message, message, step


def make_log_lines(spark, **lines_by_file):
    rows = [
        (f"{name}.txt", line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return made_up.make_dataframe(spark, rows, TABLE_SCHEMAS["text_log_lines"])


def apply_to_texts(spark, texts, column_fn):
    return dict(
        collect_rows(
            made_up.make_dataframe(spark, zip(texts), "text string").select(
                "text", column_fn(col("text"))
            )
        )
    )


def read_csv_rows(path):
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.DictReader(file, delimiter=";"))


def test_invalid_utf8_bytes_are_replaced_per_unicode_standard(spark, tmp_path):
    edge_case_bytes = b"a\r\n\x80\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\x90\xff"
    content = bytes(random.Random(1).choices(edge_case_bytes, k=20_000))
    (tmp_path / "a.txt").write_bytes(content)
    expected = [
        ("a.txt", line_no, line.decode(errors="replace"))
        for line_no, line in enumerate(content.splitlines(), 1)
    ]
    assert_same_rows(read_text_logs(spark, str(tmp_path)), expected)


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"{line_no}\r\n" for line_no in range(1, 9001)), newline=""
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert (
            spark.read.text(str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            > 8
        )
        lines_df = read_text_logs(spark, str(tmp_path))
    assert_same_rows(
        lines_df, [("a.txt", line_no, str(line_no)) for line_no in range(1, 9001)]
    )


def test_reassembly_handles_very_large_records(spark):
    # Suffixes cover valid JSON, an invalid escape, an unterminated string and trailing content.
    suffixes_df = made_up.make_dataframe(
        spark,
        enumerate(['\\"\\u00e9"}', '\\q"}', '\\"}', '"} {}']),
        "line_no bigint, rest string",
    )
    text_col = concat(
        lit('{"a":"'), repeat(lit("x"), 21_000_000 + col("line_no").cast("int")), "rest"
    )
    lines_df = suffixes_df.withColumns(
        {"file_name": lit("a.txt"), "line_text": text_col}
    )
    assert collect_rows(
        reassemble_records(lines_df).select("line_no", length("record_text"))
    ) == [(0, 21_000_016)]


def test_reassembles_multiline_records_and_drops_malformed_records(spark):
    first_file_lines = [
        '{"a":1}',
        ' {"b":',
        "",
        "\t2} ",
        "stray",
        "stray}",
        '{"cut":',
        '{"c":"x',
        'y"}',
        '{"d":{}',
        "}",
        "{} {}",
        '{"e":',
    ]
    long_record = ['{"n":[0', *[",1"] * 9000, "]}"]
    expected = [
        ("a.txt", 1, 1, '{"a":1}'),
        ("a.txt", 2, 2, '{"b": 2}'),
        ("a.txt", 8, 2, '{"c":"x y"}'),
        ("b.txt", 2, 9002, " ".join(long_record)),
    ]
    assert_same_rows(
        reassemble_records(
            make_log_lines(spark, a=first_file_lines, b=["3}", *long_record])
        ),
        expected,
    )


def test_falsy_case_ids_are_dropped_but_their_string_forms_are_kept(spark):
    messages = [
        message(step("A"), case=case_id)
        for case_id in (0, 0.0, False, "", [], {}, None, "0", "false", "[]", 7, True)
    ]
    records_df = legacy.classify_records(
        reassemble_records(make_log_lines(spark, a=messages))
    )
    assert_same_rows(
        records_df.select("CaseId"), zip(["0", "false", "[]", "7", "true"])
    )


def test_legacy_timestamp_parsing_drops_utc_offsets(spark):
    expected = {
        "2025-03-01T10:00:00.123456Z": "2025-03-01 10:00:00.123",
        "2025-03-01T10:00:00.123-05:00": "2025-03-01 10:00:00.123",
        "2025-03-01 10:00:00": "2025-03-01 10:00:00",
        "2025-03-01T10:00:00-05:00": None,
        "2025-02-30T10:00:00Z": None,
        "1741000000000": None,
    }
    assert (
        apply_to_texts(
            spark, expected, lambda text_col: utc_text(parse_legacy_timestamp(text_col))
        )
        == expected
    )


def test_tooltip_formatting(spark):
    expected = {
        '{"z":"a\\nb","a":2.50,"k":2e2,"n":null}': "z: a b ||| a: 2.5 ||| k: 200.0 ||| n: None",
        '{"o":{"y":true,"x":{"b":1,"a":2}},"e":{}}': "o: |||    - y: True |||    - x: {'b': 1, 'a': 2} ||| e:",
        '{"l":["a",1,{"k":null}]}': "l: ['a', 1, {'k': None}]",
        '{{"a":"1","b":"2", "c}}': '{"a":"1" ||| "b":"2" ||| "c}',
        '["a","b"]': '["a" ||| "b"]',
        "'a','b'": "'a' ||| 'b'",
        '{"a":NaN}': '"a":NaN',
        '{"half":"\\ud83d"}': "half: ?",
        "{}": "",
        "": "",
    }
    assert apply_to_texts(spark, expected, tooltip) == expected


def test_exports_are_quoted_ordered_and_round_trip_unchanged(spark, tmp_path, folder):
    values = ['a;"b"', "ñ\\", "", "null"]
    export_categories(
        make_log_lines(
            spark, a=[message(assign("v", value), None) for value in values]
        ),
        folder,
    )
    export_path = tmp_path / "4_Contexto/a_ctx.csv"
    assert [path for path in tmp_path.rglob("[!.]*") if path.is_file()] == [export_path]
    rows = read_csv_rows(export_path)
    assert [row["Valor"] for row in rows] == values
    header = schemas.EXPORT_HEADERS["4_Contexto"]
    assert export_path.read_bytes().decode() == made_up.export_text(
        header, [row.values() for row in rows]
    )


def test_log_with_multiple_input_splits_produces_single_export(spark, tmp_path, folder):
    block_names = [str(index) for index in range(5000)]
    (tmp_path / "a.txt").write_text(
        "\n".join(message(step(block)) for block in block_names)
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "150000"}):
        report_df = export_text_logs(spark, folder, f"{folder}/exports")
    details_by_file = {
        path.name: [row["Detalle"] for row in read_csv_rows(path)]
        for path in tmp_path.rglob("*.csv")
    }
    assert details_by_file == {"a_nav.csv": block_names}
    assert collect_rows(report_df) == [("a.txt", "1_Navegacion", "a_nav.csv", 5000, 1)]


def test_rerun_overwrites_only_exports_of_reprocessed_logs(spark, tmp_path, folder):
    export_categories(
        make_log_lines(
            spark,
            a=[message(step("A")), message(made_up.DEAD_END)],
            b=[message(step("B"))],
        ),
        folder,
    )
    export_categories(make_log_lines(spark, a=[message(step("C"))]), folder)
    details_by_file = {
        path.name: [row["Detalle"] for row in read_csv_rows(path)]
        for path in tmp_path.rglob("*.csv")
    }
    assert details_by_file == {"a_nav.csv": ["C"], "b_nav.csv": ["B"]}
    assert len(list(tmp_path.glob("_retired/*/5_Errores_Motor/a_err.csv.old"))) == 1


def test_build_master_reports_corrupt_exports_and_overwrites_previous_output(
    spark, tmp_path, caplog
):
    exports_dir = tmp_path / "año 2025+"
    output_dir = tmp_path / "100% output"
    export_categories(
        make_log_lines(spark, a=map(message, [call_message(), *map(step, "ABCDE")])),
        str(exports_dir),
    )
    (exports_dir / "1_Navegacion/cut.csv").write_bytes(
        (exports_dir / "1_Navegacion/a_nav.csv").read_bytes()[:-5]
    )
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("kept")
    with caplog.at_level(logging.WARNING):
        assert [
            build_master(spark, str(exports_dir), str(output_dir)).rows_written
            for _ in range(2)
        ] == [6, 6]
    assert "skipped 1_Navegacion/cut.csv: a quote is never closed" in caplog.messages
    details = [
        row["Valor_Detalle"]
        for part_file in output_dir.glob("master/*.csv")
        for row in read_csv_rows(part_file)
    ]
    assert sorted(details) == ["5 ms", *"ABCDE"]
    assert_same_rows(
        spark.read.parquet(str(output_dir / "export_audit")).select("status"),
        zip(["ok", "ok", "broken"]),
    )
    assert (output_dir / "notes.txt").exists()


def test_master_layout_is_consistent_across_input_sizes(spark, tmp_path):
    values, part_counts = [' a;"b" ', "dos\nlíneas\r", "\\", "#", "null", ""], []
    for num_files in (6, 1, 0):
        (category_dir := tmp_path / f"exports-{num_files}/4_Contexto").mkdir(
            parents=True
        )
        header = schemas.EXPORT_HEADERS["4_Contexto"]
        for file_index, value in enumerate(values[:num_files]):
            (category_dir / f"{file_index}.csv").write_text(
                made_up.export_text(header, [[value] * len(header)]), newline=""
            )
        report = build_master(spark, str(category_dir.parent), str(tmp_path))
        part_files = list(tmp_path.glob("master/[!._]*"))
        assert all(
            path.match("part-*.csv")
            and path.read_bytes().startswith(b"\xef\xbb\xbfTABLA;")
            for path in part_files
        )
        assert sorted(
            row["Valor_Detalle"] for path in part_files for row in read_csv_rows(path)
        ) == sorted(values[:num_files])
        assert_same_rows(report.rows.select("Valor_Detalle"), zip(values[:num_files]))
        part_counts.append(len(part_files))
    assert part_counts[0] > 1 and part_counts[1:] == [1, 1]


def test_overwrite_rejects_master_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "master").mkdir()
    (tmp_path / "master/notes.txt").write_text("kept")
    with pytest.raises(ValueError, match="not parts of this CSV"):
        overwrite_part_files(spark.range(1), str(tmp_path / "master"))
