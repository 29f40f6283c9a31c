"""End-to-end pipeline tests on a corpus with one test case per stage. The texts and the password are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from chattrail.llm.corpus import TABLE_SCHEMAS
from chattrail.llm.secrets.scan import MASK
from chattrail.workspace import stored
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    perturb_words,
    table,
)
from tests.llm.test_packing import compute_expected_pieces

BENCHMARK_ITEM = prose(900, 30)
CLEAN_DOCS = [(n, prose(100 + n, 150)) for n in range(30)] + [
    (None, prose(130, 150)),
    (31, f"{prose(131, 3000)} {BENCHMARK_ITEM}"),
]
LOW_QUALITY_DOCS = [
    (40 + n, prose(140 + n, 150).replace(" ", " | ")) for n in range(15)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (60, CLEAN_DOCS[1][1]),
    (61, perturb_words(CLEAN_DOCS[2][1], 0, 2)),
]
LEAKED_SECRET_TEMPLATE = prose(170, 60) + " password={} " + prose(171, 60)


@pytest.fixture
def corpus(spark, folder):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        (70, None),
        (71, "too short"),
        (72, f"{prose(172, 50)} {BENCHMARK_ITEM}"),
    ]
    labels = [(n, 1) for n in range(20)] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:10]
    ]
    documents(
        spark, [*rows, (73, LEAKED_SECRET_TEMPLATE.format("9f3a7c1be04d52a6c8"))]
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, TABLE_SCHEMAS["labels"]).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], TABLE_SCHEMAS["benchmark"]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return folder


@pytest.mark.parametrize("folder", ["remote"], indirect=True)
def test_pipeline_applies_every_stage(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert_same_rows(
        packed_df,
        compute_expected_pieces(
            [*CLEAN_DOCS, (73, LEAKED_SECRET_TEMPLATE.format(MASK))], 2048
        ),
    )


@pytest.mark.parametrize("folder", ["mounted"], indirect=True)
@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_rows(),
            (73, LEAKED_SECRET_TEMPLATE.format("9f3a7c1be04d52a6c8")),
        ],
        [],
    ],
    ids=["odd", "none"],
)
def test_stages_preserve_schema_and_keep_n_chars_consistent(spark, corpus, rows):
    docs_df = stored(
        documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, corpus)
        assert output_df.dtypes == docs_df.dtypes
        lengths = collect_rows(output_df.select("text", "n_chars"))
        assert bool(lengths) == bool(rows) and all(
            n == (text and len(text)) for text, n in lengths if text != ""
        )
    assert corpus_pipeline.pack_sequences(spark, docs_df, corpus).where(
        "piece = 0"
    ).count() == len(rows)
