"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.batches import (
    Batches,
    WordCache,
    TokenizedTexts,
    cut,
    chunk_batches,
    map_batches,
    concat_ranges,
    broadcast_model,
)
from touchline.llm.columns import WHITE_SPACE, text_or_empty

_TEXTS_PER_CALL = 2_000

# Test inputs for whitespace handling: letters, digits, punctuation and an accent on both sides of a separator.
_PROBE_WORDS = ("a", "b", "1", "2", "?", "!", "'", "s", "É", "́", "the", "end.")


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, chunk_size: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of ``chunk_size`` tokens. The last may be shorter.

    ``tokenizer_path`` is a ``tokenizers`` library file. The result has ``doc_id``, ``piece`` (the chunk index),
    ``start``, ``length`` and ``ids`` (packed little-endian uint32). Null or empty text yields one chunk
    containing only ``eos_id``. Duplicate rows and rows with null ids are processed like any other.
    """
    encoder_bc = broadcast_model(
        docs.sparkSession, _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            ids, text_offsets = encoder_bc.value.encode(batch["text"])
            ids = np.insert(ids, text_offsets[1:], eos_id)
            text_offsets = text_offsets + np.arange(len(text_offsets))
            n_chunks = -(-np.diff(text_offsets) // chunk_size)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                text_offsets[row_indices] + chunk_indices * chunk_size, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * chunk_size,
                    "length": np.diff(chunk_offsets),
                    "ids": cut(ids.astype("<u4").view(np.uint8), 4 * chunk_offsets),
                }
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@dataclass(frozen=True)
class _Encoder:
    definition: str

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, along with each text's offsets into it."""
        if not self._ignores_white_space:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = TokenizedTexts.of(texts)
        ids = self._word_ids(words.values)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(strings), _TEXTS_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for batch in encoded_batches for encoding in batch],
            pa.list_(pa.uint32()),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        """Whether whitespace acts only as a word delimiter, so that token ids can be cached per distinct word."""
        expected_ids = self._encode_each(pa.array(_PROBE_WORDS)).values.to_pylist()
        probe_texts = [
            separator.join(["", *_PROBE_WORDS, ""])
            for separator in (*WHITE_SPACE, WHITE_SPACE)
        ]
        return all(
            ids == expected_ids
            for ids in self._encode_each(pa.array(probe_texts)).to_pylist()
        )

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._encode_each)
