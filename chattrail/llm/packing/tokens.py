"""Tokenize documents and split the token ids into pieces that each fit in a sequence."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from chattrail.llm.common.arrays import to_list_array, lengths_to_offsets, concat_ranges
from chattrail.llm.common.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BATCH_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20
_PUNCTUATION = b".,;:!?"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Encodes texts with the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        ids, counts = [np.zeros(0, ID_TYPE)], []
        for chunk in texts.parts(1 << 16):
            strings = [
                data.decode(errors="replace") for data in chunk.to_arrow().to_pylist()
            ]
            chunk_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(chunk_ids), ID_TYPE))
            counts += map(len, chunk_ids)
        return np.concatenate(ids), lengths_to_offsets(counts)


class CachedWordEncoder(Encoder):
    """Byte-level BPE encoder that caches ids per distinct word. Matches ``Encoder`` but is several times faster.

    Byte-level BPE pre-tokenizes with a fixed regex and never merges across the resulting boundaries. Texts
    are split only where that regex is guaranteed to split.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._doubtful_leads = bytes(
            {
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            }
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        config = json.loads(tokenizer_json)
        required_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            required_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and config["model"]["type"] == "BPE"
            and not any(
                map(
                    config["model"].get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(
                re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
                for token in config["added_tokens"]
            )
            and not any(
                token[flag]
                for token in config["added_tokens"]
                for flag in ("lstrip", "rstrip", "single_word")
            )
        )

    def _last_spaces(self, texts: Texts) -> np.ndarray:
        """Return a mask of the spaces and newlines whose next byte cannot start whitespace or an added token."""
        is_word_byte = (texts.data > ord(" ")) & ~texts.among(self._doubtful_leads)
        is_word_byte[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = False
        return texts.among(b" \n") & np.roll(is_word_byte, -1)

    def _cut(self, texts: Texts) -> Texts:
        last_space = self._last_spaces(texts)
        after_letter = np.roll(texts.lower_case().in_range("a", "z"), 1)
        split_mask = (
            last_space
            | np.roll(last_space & texts.among(b"\n"), 1)
            | (after_letter & texts.among(_PUNCTUATION))
        )
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        return Texts(texts.data, np.flatnonzero(split_mask))

    def _encode_new(self, words: Texts) -> pa.ListArray:
        """Encode uncached words in concatenated groups.

        A word that starts with a space marked by ``_last_spaces`` can safely be appended to any other word.
        """
        starts = words.offsets[:-1]
        is_group_start = ~self._last_spaces(words)[starts] | (
            np.arange(len(starts)) % 256 == 0
        )
        ids, _ = super().encode(
            Texts(words.data, np.append(starts[is_group_start], len(words.data)))
        )
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not texts.is_valid_utf8():
            return super().encode(texts)
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        words = self._cut(texts)
        num_cached = len(self._words)
        batch_words = words.to_arrow().dictionary_encode()
        merged_words = pa.concat_arrays(
            [self._words, batch_words.dictionary]
        ).dictionary_encode()
        self._words = merged_words.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(Texts.of(self._words[num_cached:]))]
        )
        ids = self._ids.take(merged_words.indices[num_cached:]).take(
            batch_words.indices
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(words.offsets, texts.offsets)],
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], eos_id)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(np.repeat(np.arange(len(piece_counts)), piece_counts)),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": Texts(
            ids.astype(ID_TYPE).view(np.uint8),
            lengths_to_offsets(lengths) * ID_TYPE.itemsize,
        ).to_arrow(),
    }
    return pa.record_batch(columns)


def tokenize_documents(
    docs: DataFrame, capacity: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row's full text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. The tokenizer file
    is broadcast to the executors and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Null text is treated as empty and yields only ``eos_id``. Rows are processed regardless of ``doc_id``, so
    duplicate rows produce duplicate pieces. Other columns are ignored, and empty input returns no rows.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    encoder_cls = (
        CachedWordEncoder if CachedWordEncoder.suits(broadcast_json.value) else Encoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(broadcast_json.value)
            doc_ids = batch["doc_id"]
            for chunk in Texts.of(batch["text"]).parts(_BATCH_BYTES):
                yield _split_into_pieces(
                    doc_ids, *encoder.encode(chunk), capacity, eos_id
                )
                doc_ids = doc_ids[len(chunk.offsets) - 1 :]

    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    ).mapInArrow(tokenize, _PIECES_SCHEMA)
