"""Test sentence deduplication against a brute-force search over all sentence spans."""

import re
from itertools import combinations
from random import Random

import pytest

from chattrail.llm import queries
from chattrail.llm.dedup.sentences import SpanConfig, remove_repeated_sentences
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    rank,
    get_sample_dir,
    load_sample_rows,
)

SENTENCE_PATTERN = re.compile(rb"""(?=\S)[^\n]*?(?:[.!?]["')\]]?(?!\S)|\n|\Z)\s*""")
MAX_RUN_LENGTH = 20


def brute_force_sentence_dedup(rows, shape):
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        data = (text or "").encode()
        sentences, duplicate_indices = SENTENCE_PATTERN.findall(data), set()
        words = [tuple(sentence.split()) for sentence in sentences]
        for start in range(len(words)):
            for stop in range(
                start + shape.sentences, min(len(words), start + MAX_RUN_LENGTH) + 1
            ):
                if sum(map(len, span := tuple(words[start:stop]))) >= shape.words:
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        leading_whitespace = data[: len(data) - len(data.lstrip())]
        deduped_texts[doc_id, text] = (
            text
            and (
                leading_whitespace
                + b"".join(
                    s for n, s in enumerate(sentences) if n not in duplicate_indices
                )
            ).decode()
        )
    return [(doc_id, deduped_texts[doc_id, text]) for doc_id, text in rows]


@pytest.mark.parametrize("shape", [SpanConfig(3, 1, None), SpanConfig(2, 18, None)])
def test_edge_cases_match_brute_force(spark, shape):
    quoted = 'He said "no." (Really!) Why?\nA title\nThe end.'
    rows = [row for row in make_edge_case_rows() if row[0] != 1001] + [
        (2000, quoted),
        (2001, f"  Start. {quoted} More."),
    ]
    result_df = remove_repeated_sentences(
        documents(spark, rows), shape, shard_bytes=50_000
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), brute_force_sentence_dedup(rows, shape)
    )


def test_documents_with_same_id_keep_one_copy_of_shared_passage(spark):
    passage = prose(0, 60)
    result_df = remove_repeated_sentences(
        documents(spark, [(1, f"Aa. {passage}"), (1, f"Bb. {passage}")])
    )
    assert sorted(row.n_removed_bytes for row in result_df.collect()) == [
        0,
        len(passage.encode()),
    ]


@pytest.mark.parametrize("punctuated", [True, False])
def test_only_documents_with_duplicate_passages_are_modified(spark, punctuated):
    def make_text_with_passage(doc_seed: int, passage_seed: int) -> str:
        words = prose(doc_seed, 120).split()
        passage = prose(passage_seed, 50)[:-1]
        offset = Random(doc_seed).randint(10, 110)
        return " ".join(
            [
                *words[:offset],
                passage if punctuated else passage.replace(".", ""),
                *words[offset:],
            ]
        )

    rows = [(n, make_text_with_passage(n, 1000 + n % 200)) for n in range(400)] + [
        (n, prose(n, 200)) for n in range(400, 500)
    ]
    modified_ids = {
        row.doc_id
        for row in remove_repeated_sentences(documents(spark, rows)).collect()
        if row.n_removed_bytes
    }
    assert modified_ids == set(range(200, 400))


def test_deduplicates_short_spans_and_scripts_without_spaces(spark):
    # All texts are synthetic.
    chinese = "今天早上我们一起去河边的市场买了很多新鲜的蔬菜。回家以后大家围着桌子包饺子一直忙到天黑。"
    nested = "a b c d e f g h i j k l. Ho. Ha. Hm. m n o p q r s t u v w x."
    test_cases = [
        ("Go on. Stop it. Come back.", None),
        ("Well then. Go on. Stop it. Come back. Fine.", "Well then. Fine."),
        ("Two in common. Go on. Stop it. No more.", None),
        ("Good day. Be well.", None),
        ("Good day. Be well.", ""),
        (chinese, None),
        (f"你好！{chinese}再见。", "你好！再见。"),
        ("下雨了。「真的吗？！」快走。", None),
        ("天黑了。下雨了。「真的吗？！」 快走。好", "天黑了。好"),
        ("वह आया। वह बैठा। वह गया।", None),
        ("सुनो। वह आया। वह बैठा। वह गया।", "सुनो। "),
        (nested, None),
        (nested, ""),
    ]
    result_df = remove_repeated_sentences(
        documents(spark, enumerate(text for text, _ in test_cases))
    )
    expected = [
        (n, text if deduped is None else deduped)
        for n, (text, deduped) in enumerate(test_cases)
    ]
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_mixed_short_and_long_spans_match_brute_force(spark):
    # The sentences are synthetic.
    sentence_pool = [
        *(f"{'la ' * n}end{n}. " for n in (0, 1, 2, 3, 8, 14)),
        *(f"{'山' * n}。" for n in (1, 2, 15, 30)),
        "Top\n",
    ]
    rng, seen, expected = Random(0), set(), []
    texts = [rng.choices(sentence_pool, k=rng.randint(1, 9)) for _ in range(300)]
    for doc_id, sentences in enumerate(texts := texts + texts[:30]):
        duplicate_indices = set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            words = " ".join(span := tuple(sentences[start:stop])).split()
            is_long = len(words) >= 18 or len("".join(words).encode()) >= 100
            if len(span) >= 3 or (len(span) == 2 and (is_long or len(sentences) == 2)):
                duplicate_indices.update(range(start, stop) if span in seen else ())
                seen.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    sentence
                    for n, sentence in enumerate(sentences)
                    if n not in duplicate_indices
                ),
            )
        )
    result_df = remove_repeated_sentences(
        documents(spark, enumerate(map("".join, texts)))
    )
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_later_duplicates_in_sample_become_empty(spark):
    deduped_texts = dict(
        collect_rows(
            queries.repeated_sentences(spark, get_sample_dir()).select("doc_id", "text")
        )
    )
    seen = set()
    duplicate_ids = [
        n
        for n, text in sorted(load_sample_rows())
        if (text in seen or seen.add(text)) and len(text.split()) > 20
    ]
    assert (
        len(deduped_texts) == len(load_sample_rows())
        and duplicate_ids
        and not any(deduped_texts[doc_id].strip() for doc_id in duplicate_ids)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_rows(remove_repeated_sentences(documents(spark, rows))) == [
        (1, None, 0, 0)
    ] * len(rows)
