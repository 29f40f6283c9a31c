"""Deduplicate sentence spans across the corpus, keeping the first occurrence.

A sentence ends at a line break, or with a word ending in ``.``, ``!`` or ``?`` and an optional closing quote
or bracket. Non-ASCII terminators, such as ``。``, end a sentence even if no space follows. A *span* is a
sequence of consecutive sentences. Spans are hashed and joined across the corpus; the first occurrence of each is
kept, and the sentences in all later occurrences are removed. Only the shortest span starting at each sentence
and the shortest ending at it need to be hashed, because these cover every longer span.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from chattrail.llm.common.arrays import (
    extend_hashes,
    hash_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sliding_reduce,
)
from chattrail.llm.common.documents import DOC_KEY_TYPE, apply_edits, select_keyed_docs
from chattrail.llm.common.shards import SHARD_BYTES, KeyFrequencies, Shard, Shards
from chattrail.llm.common.texts import Texts, WordSpans
from chattrail.operators.groups import join_groups
from chattrail.workspace import RollingCheckpoint

_SPANS_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, start bigint, end bigint, hash bigint, opening bigint"
)

# Non-ASCII sentence terminators, and the closing punctuation that may follow a terminator in the same sentence.
_NON_ASCII_TERMINATORS = "".join(
    regex.findall(r"\p{Sentence_Terminal}", "".join(map(chr, range(0x80, 0x20000))))
)
_NON_ASCII_CLOSERS = "”’»›」』｣）］｝】〕〗〉》＂＇"
_ASCII_CLOSERS = b"\"')]"


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span needs at least ``sentences`` consecutive sentences and ``words`` words.

    The word minimum preserves short phrases that repeat by chance. Sentences longer than ``run_on`` words are
    split at content-defined boundaries, which depend only on nearby words, so a passage is detected even if it
    has little punctuation or was pasted mid-sentence. Set ``run_on`` to None to disable splitting.

    Surrounding text can only shift boundaries within ``run_on`` words of a passage's ends. A repeated passage of
    ``words + 2 * run_on`` words (50 by default) therefore always contains a repeated span, provided that its line
    breaks match and that ``words`` words cannot fit into fewer than ``sentences`` sentences.

    Two options allow spans below the word minimum. ``word_bytes`` accepts words totalling that many bytes, which
    is needed for scripts without spaces. ``whole_sentences`` accepts that many unsplit sentences regardless of
    length, as well as an entire text that has fewer than that but at least ``sentences``.
    """

    sentences: int = 2
    words: int = 18
    run_on: int | None = 16
    word_bytes: int | None = None
    whole_sentences: int | None = None


DEFAULT_SPAN_CONFIG = SpanConfig(word_bytes=100, whole_sentences=3)


def _non_ascii_char_mask(texts: Texts, characters: str) -> np.ndarray:
    """Return a mask of the bytes that belong to any of the given non-ASCII characters."""
    starts = np.flatnonzero(texts.data >= 0xC0)
    sizes = 2 + (texts.data[starts] >= 0xE0) + (texts.data[starts] >= 0xF0)
    codes = texts.eights()[starts].view(np.int64) & ((1 << 8 * sizes) - 1)
    is_match = np.isin(
        codes,
        [int.from_bytes(character.encode(), "little") for character in characters],
    )
    mask = np.zeros(len(texts.data), bool)
    mask[concat_ranges(starts[is_match], sizes[is_match])] = True
    return mask


def _find_non_ascii_sentence_ends(texts: Texts) -> np.ndarray:
    """Return the end offsets of sentences with a non-ASCII terminator, including any closing punctuation."""
    is_terminator = _non_ascii_char_mask(texts, _NON_ASCII_TERMINATORS)
    if not is_terminator.any():
        return np.zeros(0, np.int64)
    _, ends, _ = texts.runs(
        is_terminator
        | _non_ascii_char_mask(texts, _NON_ASCII_CLOSERS)
        | texts.among(_ASCII_CLOSERS)
    )
    return np.unique(
        ends[np.searchsorted(ends, np.flatnonzero(is_terminator), "right")]
    )


def _split_words_and_sentences(texts: Texts) -> tuple[WordSpans, np.ndarray]:
    """Return the words, also split after non-ASCII terminators, and a mask of those that end a sentence."""
    breaks = np.union1d(texts.offsets, _find_non_ascii_sentence_ends(texts))
    words = Texts(texts.data, breaks).words()
    is_terminator = texts.among(b".!?")
    last_pos = words.ends - 1
    is_sentence_end = is_terminator[last_pos] | (
        texts.among(_ASCII_CLOSERS)[last_pos]
        & is_terminator[np.maximum(last_pos - 1, words.starts)]
    )
    line_starts = np.concatenate(
        [
            np.searchsorted(words.starts, np.flatnonzero(texts.among(b"\n"))),
            words.offsets,
        ]
    )
    is_sentence_end[line_starts[line_starts > 0] - 1] = True
    return (
        words._replace(offsets=np.searchsorted(words.starts, texts.offsets)),
        is_sentence_end,
    )


def _split_long_sentences(
    is_sentence_end: np.ndarray, words: WordSpans, max_words: int | None
) -> np.ndarray:
    """Return the sentence-end mask with extra boundaries that split sentences longer than ``max_words``."""
    if not max_words or len(is_sentence_end) <= max_words:
        return is_sentence_end
    # Winnowing: in each window of ``max_words`` word gaps within a sentence, split at the lowest bigram hash.
    gap_hashes = (
        extend_hashes(words.hashes, np.roll(words.hashes, -1)) * ~is_sentence_end
    )
    min_hashes = np.pad(
        sliding_reduce(np.minimum, gap_hashes, max_words), max_words - 1
    )
    return is_sentence_end | (
        gap_hashes == sliding_reduce(np.maximum, min_hashes, max_words)
    )


def _find_whole_sentence_spans(
    sentence_bounds: np.ndarray, text_offsets: np.ndarray, shape: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of spans that qualify by sentence count alone.

    ``sentence_bounds`` holds the boundaries of the original, unsplit sentences.
    """
    offsets = np.searchsorted(sentence_bounds, text_offsets)
    text_ids = parent_indices(offsets)
    starts = np.arange(len(sentence_bounds) - 1)
    stops = np.minimum(starts + shape.whole_sentences, offsets[text_ids + 1])
    is_valid = (stops - starts == shape.whole_sentences) | (
        (starts == offsets[text_ids]) & (stops - starts >= shape.sentences)
    )
    return sentence_bounds[starts[is_valid]], sentence_bounds[stops[is_valid]]


def _extract_chunk_spans(texts: Texts, shape: SpanConfig) -> tuple[np.ndarray, ...]:
    words, is_sentence_end = _split_words_and_sentences(texts)
    bounds = np.append(
        0,
        np.flatnonzero(_split_long_sentences(is_sentence_end, words, shape.run_on)) + 1,
    )
    sentence_hashes = hash_lists(words.hashes, np.diff(bounds))
    text_offsets = np.searchsorted(bounds, words.offsets)
    text_ids = parent_indices(text_offsets)
    sentence_ids = np.arange(len(sentence_hashes))
    size_criteria = [(bounds, shape.words)]
    if shape.word_bytes:
        size_criteria.append(
            (lengths_to_offsets(words.ends - words.starts)[bounds], shape.word_bytes)
        )
    min_stops = np.min(
        [
            np.searchsorted(sums, sums[:-1] + min_size)
            for sums, min_size in size_criteria
        ],
        axis=0,
    )
    max_starts = np.max(
        [
            np.searchsorted(sums, sums[1:] - min_size, "right") - 1
            for sums, min_size in size_criteria
        ],
        axis=0,
    )
    min_stops = np.maximum(sentence_ids + shape.sentences, min_stops)
    max_starts = np.minimum(sentence_ids + 1 - shape.sentences, max_starts)
    is_start = min_stops <= text_offsets[text_ids + 1]
    is_end = (max_starts >= text_offsets[text_ids]) & (
        min_stops[np.maximum(max_starts, 0)] != sentence_ids + 1
    )
    starts = np.append(sentence_ids[is_start], max_starts[is_end])
    stops = np.append(min_stops[is_start], sentence_ids[is_end] + 1)
    if shape.whole_sentences:
        whole_starts, whole_stops = _find_whole_sentence_spans(
            np.flatnonzero(np.append(True, is_sentence_end)[bounds]),
            text_offsets,
            shape,
        )
        is_short = whole_stops < min_stops[whole_starts]
        starts = np.append(starts, whole_starts[is_short])
        stops = np.append(stops, whole_stops[is_short])
    text_ids = text_ids[starts]
    order = np.argsort(text_ids, kind="stable")
    text_ids = text_ids[order]
    starts = starts[order]
    stops = stops[order]
    # A sentence's byte range includes its trailing whitespace.
    byte_offsets = np.append(words.starts, len(texts.data))[bounds]
    return (
        np.bincount(text_ids, minlength=len(text_offsets) - 1),
        byte_offsets[starts] - texts.offsets[text_ids],
        np.minimum(byte_offsets[stops], texts.offsets[text_ids + 1])
        - texts.offsets[text_ids],
        hash_lists(
            sentence_hashes[concat_ranges(starts, stops - starts)], stops - starts
        ),
        sentence_hashes[starts],
    )


def _extract_spans(texts: Texts, shape: SpanConfig) -> dict[str, np.ndarray]:
    """Return the span ``count`` per text, and each span's byte range and two hashes (128 bits in total)."""
    columns = zip(*(_extract_chunk_spans(chunk, shape) for chunk in texts.parts()))
    return dict(
        zip(("count", "start", "end", "hash", "opening"), map(np.concatenate, columns))
    )


def _find_recurring_spans(
    shard: Shard, frequencies: KeyFrequencies, shape: SpanConfig
) -> pa.Table:
    spans = _extract_spans(shard.texts, shape)
    is_repeated = frequencies.of(spans["hash"]) > 1
    docs = shard.docs.take(
        np.repeat(np.arange(len(shard.docs)), spans.pop("count"))[is_repeated]
    )
    return pa.table(
        {
            "doc": docs,
            **{
                name: column[is_repeated].view(np.int64)
                for name, column in spans.items()
            },
        }
    )


def _build_removal_edits(duplicates: DataFrame) -> DataFrame:
    """Build each document's ``edits``, with one deletion per span.

    Edits must not nest, so a nested span is extended to the end of the enclosing span.
    """
    max_end = F.max("end").over(Window.partitionBy("doc").orderBy("start", "end"))
    edits = duplicates.select(
        "doc",
        struct("start", max_end.alias("end"), lit("").alias("replacement")).alias(
            "cut"
        ),
    )
    return edits.groupBy("doc").agg(sort_array(collect_list("cut")).alias("edits"))


def remove_repeated_sentences(
    docs: DataFrame,
    shape: SpanConfig = DEFAULT_SPAN_CONFIG,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove sentence spans that also start earlier in the same document or in one with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_repeated_spans`` and ``n_removed_bytes`` for each row. Spans
    match if they have the same words and sentence boundaries, regardless of the whitespace between them.

    Null texts stay null. Duplicate rows are treated as one document and each receive its result. Ties on id are
    broken by text hash, and null ids sort last. Other columns are ignored, empty input returns no rows, and
    texts are never truncated.
    """
    checkpoint = RollingCheckpoint()
    spans = Shards.of(docs, shard_bytes).with_frequencies(
        lambda texts: _extract_spans(texts, shape)["hash"],
        partial(_find_recurring_spans, shape=shape),
        _SPANS_SCHEMA,
    )
    spans = checkpoint.store(spans)
    position = struct("doc", "start")
    first_occurrences = spans.groupBy("hash", "opening").agg(
        F.min(position).alias("first")
    )
    duplicates = join_groups(spans, first_occurrences, ["hash", "opening"]).where(
        position > col("first")
    )
    edits = checkpoint.store(_build_removal_edits(duplicates))
    edited_docs = (
        select_keyed_docs(docs)
        .join(edits, "doc", "left")
        .withColumn("rest", apply_edits(col("text"), col("edits")))
    )
    return edited_docs.selectExpr(
        "doc_id",
        "rest AS text",
        "bigint(coalesce(array_size(edits), 0)) AS n_repeated_spans",
        "bigint(coalesce(octet_length(text) - octet_length(rest), 0)) AS n_removed_bytes",
    )
