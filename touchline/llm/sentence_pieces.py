"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Text is normalised by longest-prefix matching against the model's precompiled character map, recording the
source offset of each byte. The normalised text is then segmented, and piece boundaries are mapped back to
source offsets. Token ids match those of the ``sentencepiece`` library, without BOS or EOS ids.

Null and empty texts produce no pieces and decode to an empty string. Rows are processed independently, so
document ids and duplicates have no effect and no shuffle is needed. Texts are never truncated.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import (
    Batches,
    WordCache,
    sizes_to_offsets,
    cut,
    chunk_batches,
    to_list_array,
    map_batches,
    broadcast_model,
)
from touchline.llm.columns import text_or_empty
from touchline.llm.piece_model import SPACE_MARK, PieceModel
from touchline.llm.piece_normalizer import AligningNormalizer


def encode_documents(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row to ``doc_id``, ``ids`` and ``offsets``, optionally adding the round-tripped text as ``decoded``.

    Piece ``i`` covers the text's UTF-8 bytes in ``[offsets[i], offsets[i + 1])``. If one character produces
    several pieces, the last gets the character's span and the others get empty spans.
    """
    encoder_bc = broadcast_model(
        docs.sparkSession, PieceEncoder(PieceModel.read(model_path))
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            ids, offsets = encoder_bc.value.encode(batch["text"])
            extra_columns = (
                {"decoded": encoder_bc.value.decode(ids)} if with_decoded else {}
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "offsets": offsets,
                    **extra_columns,
                }
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(texts_df, encode_batches, schema)


def decode_ids(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode an array of token ``ids`` to text. A null array is treated as empty, and null elements are skipped."""
    encoder_bc = broadcast_model(spark, PieceEncoder(PieceModel.read(model_path)))

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return encoder_bc.value.decode(id_lists)

    return decode_udf(F.coalesce(F.array_compact(ids.cast("array<int>")), F.array()))


@dataclass(frozen=True)
class PieceEncoder:
    """Encodes and decodes batches of text with a SentencePiece model."""

    model: PieceModel

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and source byte offsets for each text."""
        normalized, alignments = zip(
            *map(self._normalizer.normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        ids = (
            self._segment_words(normalized)
            if self.model.segments_word_by_word
            else self._segment(normalized)
        )
        widths = map(self._widths, normalized, _to_numpy_arrays(ids))
        offsets = [
            alignment[sizes_to_offsets(sizes)]
            for alignment, sizes in zip(alignments, widths)
        ]
        return ids, to_list_array(
            np.concatenate(offsets),
            sizes_to_offsets([len(row_offsets) for row_offsets in offsets]),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ``ids`` to text."""
        return pa.array(
            [
                self.model.processor.decode(row_ids) if len(row_ids) else ""
                for row_ids in _to_numpy_arrays(ids)
            ],
            pa.string(),
        )

    def _segment(self, texts: tuple[bytes, ...] | np.ndarray) -> pa.Array:
        return pa.array(
            self.model.segmenter.encode(list(texts), num_threads=1),
            pa.list_(pa.int32()),
        )

    def _segment_words(self, texts: tuple[bytes, ...]) -> pa.Array:
        """Split before each run of space markers and segment each distinct word only once."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        first, second, third = SPACE_MARK.encode()
        is_marker = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[3 : len(is_marker)] = is_marker[3:] & ~is_marker[:-3]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._word_ids(cut(data, word_offsets))
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _widths(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Return piece lengths in normalised bytes. An unknown piece's length cannot be derived from its id."""
        widths = self._piece_widths[ids]
        if widths.all():
            return widths
        pieces = self.model.segmenter.encode_as_pieces(text.decode())
        return np.where(widths > 0, widths, [len(piece.encode()) for piece in pieces])

    @cached_property
    def _normalizer(self) -> AligningNormalizer:
        return AligningNormalizer(self.model)

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(
            lambda words: self._segment(words.to_numpy(zero_copy_only=False))
        )

    @cached_property
    def _piece_widths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.model.pieces], np.int32)


def _to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
