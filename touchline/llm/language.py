"""Language identification with support for mixed-language text.

Each word is scored by its character n-grams against the languages that use its script. The Viterbi
algorithm then finds the best sequence of languages, with a penalty for each switch. Consecutive words with
the same language form a span.

Null texts and texts without letters are labelled ``und`` with score 0 and no spans, as are all texts if the
model is empty. Words in a script that no trained language uses produce ``und`` spans. Ties go to the
language that sorts first. Predictions depend only on the text, so ids and duplicates have no effect.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.batches import (
    CHUNK_BYTES,
    Batches,
    WordCache,
    TokenizedTexts,
    sizes_to_offsets,
    to_byte_buffer,
    chunk_batches,
    to_list_array,
    map_batches,
    chunk_slices,
    broadcast_model,
)
from touchline.operators.skew import prepare_join_side

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
SWITCH_PENALTY = 12.0

# Together these cap the size of the broadcast model at 64 MB.
MAX_LANGUAGES = 256
FEATURE_BITS = 16

# Unicode blocks of the major scripts. All other letters are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_SCRIPTS = len(SCRIPT_RANGES) + 1
_LONGEST_NGRAM = 4
_SMOOTHING = 0.05
_MIN_SCRIPT_SHARE = 0.02

# Cap how much one word can penalise a language that uses its script, since it may be a name or a loanword.
_MAX_WORD_EVIDENCE = 5.0
_EXCLUDED_SCORE = -1e4

_RESULT_TYPE = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes over hashed n-grams, with ``weights[feature, language]`` and a ``writes[script, language]`` mask."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
    ) -> Self:
        """Train on ``text`` and ``lang``, sampling up to ``documents_per_language`` ids per language by hash.

        Rows with no id, no label or no letters are ignored.
        """
        training_ids = prepare_join_side(
            sample_training_ids(docs, documents_per_language)
        )
        sample = docs.select("doc_id", "lang", "text").join(
            training_ids, ["doc_id", "lang"], "left_semi"
        )
        texts = sample.select("lang", _sanitize_utf8(F.col("text")).alias("text"))
        counts = map_batches(
            texts, _count_features, "lang string, feature int, n double"
        )
        totals = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        profiles = totals.groupBy("lang").agg(
            F.collect_list(F.struct("feature", "n")).alias("counts")
        )
        collected = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
        if len(collected) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

        count_matrix = np.zeros(((1 << FEATURE_BITS) + _SCRIPTS, len(collected)))
        for lang_idx, profile in enumerate(collected["counts"]):
            count_matrix[profile.values.field("feature").to_numpy(), lang_idx] = (
                profile.values.field("n").to_numpy()
            )
        ngrams, scripts = (
            part / part.sum(axis=0)
            for part in np.split(count_matrix, [1 << FEATURE_BITS])
        )
        weights = (
            np.log((1 - _SMOOTHING) * ngrams + _SMOOTHING / len(ngrams))
            / _LONGEST_NGRAM
        )
        return cls(
            tuple(collected["lang"].to_pylist()),
            weights.astype(np.float32),
            scripts >= _MIN_SCRIPT_SHARE,
        )

    def identify(
        self, spark: SparkSession, text: Column, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` (``start`` and ``end`` in code points, and ``lang``).

        A language's score is the fraction of the text's letters in its spans, weighted by each span's
        confidence. ``lang`` is the trained language with the highest score.
        """
        model = broadcast_model(spark, self)
        chunk_bytes = min(CHUNK_BYTES, 8 * CHUNK_BYTES // (len(self.languages) + 1))

        @F.arrow_udf(_RESULT_TYPE)
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = chunk_slices(texts, chunk_bytes)
            return pa.concat_arrays(
                [model.value.label(texts[chunk], switch_penalty) for chunk in chunks]
            )

        return identify_language(_sanitize_utf8(text))

    def label(
        self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY
    ) -> pa.Array:
        """Compute the ``identify`` result for a chunk of non-null ``texts``."""
        words = TokenizedTexts.of(texts)
        profile = (
            self._word_profiles(words.values)
            .values.to_numpy()
            .reshape(-1, len(self.languages) + 2)
        )
        scores = profile[:, :-1]
        letter_counts = profile[:, -1]
        states = viterbi_decode(scores, words.bounds, switch_penalty)
        text_indices = words.owners

        span_starts = np.flatnonzero(
            (np.diff(states, prepend=-1) != 0)
            | (np.diff(text_indices, prepend=-1) != 0)
        )
        span_ends = np.append(span_starts, len(states))[1:] - 1
        logits, weights = (
            np.add.reduceat(values, span_starts, dtype=np.float64)
            for values in (scores, letter_counts)
        )
        span_starts, span_ends, logits, weights = (
            values[weights > 0] for values in (span_starts, span_ends, logits, weights)
        )
        text_idx = text_indices[span_starts]
        lang_idx = states[span_starts]
        confidence = np.exp(
            logits[np.arange(len(lang_idx)), lang_idx]
            - np.logaddexp.reduce(logits, axis=1)
        )

        lang_scores = np.zeros((len(texts), len(self.languages) + 1))
        np.add.at(lang_scores, (text_idx, lang_idx), weights * confidence)
        lang_scores[:, -1] = 0
        total_letters = np.bincount(text_idx, weights, len(texts))
        predicted = np.where(
            total_letters > 0, lang_scores.argmax(axis=1), len(self.languages)
        )
        score = np.minimum(1.0, lang_scores.max(axis=1) / np.maximum(total_letters, 1))

        labels = pa.array([*self.languages, UNDETERMINED])
        byte_ends = (
            words.starts[span_ends]
            + pc.binary_length(words.values.take(span_ends)).to_numpy()
        )
        offsets = _to_code_point_offsets(
            texts, text_idx, np.stack([words.starts[span_starts], byte_ends])
        )
        spans = pa.StructArray.from_arrays(
            [*offsets, labels.take(lang_idx)], ["start", "end", "lang"]
        )
        spans_by_text = to_list_array(
            spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [labels.take(predicted), score, spans_by_text], ["lang", "score", "spans"]
        )

    @cached_property
    def _word_profiles(self) -> WordCache:
        return WordCache(self._profile)

    def _profile(self, words: pa.Array) -> pa.Array:
        """Return each word's scores for every language and for ``und``, followed by its letter count."""
        word_indices, features, script_counts = _extract_features(words)
        candidates = self.writes[script_counts.argmax(axis=1)]
        scores = np.zeros((len(words), len(self.languages) + 1))
        for lang_idx, weights in enumerate(np.ascontiguousarray(self.weights.T)):
            scores[:, lang_idx] = np.bincount(
                word_indices, weights[features], len(words)
            )
        allowed = np.column_stack([candidates, ~candidates.any(axis=1)])
        scores -= scores.max(axis=1, keepdims=True, where=allowed, initial=-np.inf)
        scores = np.where(
            allowed, np.maximum(scores, -_MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
        )
        letter_counts = script_counts.sum(axis=1, keepdims=True)
        profile = np.hstack([scores * (letter_counts > 0), letter_counts]).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(profile.ravel(), profile.shape[1])


def sample_training_ids(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return ``doc_id`` and ``lang`` for the ``sample_size`` labelled rows per language with the lowest id hashes.

    A histogram of the hashes in power-of-two buckets finds the cutoff first, so a task ranks only about
    twice the requested number of rows, however many the language has.
    """
    id_hash = F.xxhash64("doc_id")
    log2_bucket = F.length(F.bin(F.shiftright(id_hash, 1) + 2**62))
    labelled = docs.select("doc_id", "lang").dropna().withColumn("octave", log2_bucket)
    lang_window = Window.partitionBy("lang")
    preceding_count = F.sum("count").over(lang_window.orderBy("octave")) - F.col(
        "count"
    )
    histogram = (
        labelled.groupBy("lang", "octave").count().withColumn("below", preceding_count)
    )
    selected_buckets = prepare_join_side(
        histogram.filter(F.col("below") < sample_size).select("lang", "octave")
    )
    candidates = labelled.join(selected_buckets, ["lang", "octave"], "left_semi")
    ranked = candidates.withColumn(
        "place", F.row_number().over(lang_window.orderBy(id_hash))
    )
    return ranked.filter(F.col("place") <= sample_size).select("doc_id", "lang")


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Find each text's states that maximise the sum of ``scores[word, state]`` minus ``penalty`` per switch.

    Decoding is vectorised across texts: words are packed by time step, with the longest text first in each.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    step_offsets = sizes_to_offsets(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    )
    packed_idx = step_offsets[
        np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    ] + np.repeat(np.argsort(order), lengths)
    lattice = np.empty(scores.T.shape, scores.dtype)
    lattice[:, packed_idx] = scores.T
    transitions = [
        (slice(prev, prev + end - curr), slice(curr, end))
        for prev, curr, end in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), step_offsets[2:].tolist()
        )
    ]
    for prev, curr in transitions:
        prev_scores = lattice[:, prev]
        lattice[:, curr] += np.maximum(prev_scores - prev_scores.max(axis=0), -penalty)

    states = lattice.argmax(axis=0)
    keep_state = lattice >= lattice.max(axis=0) - penalty
    columns = np.arange(len(scores))
    for prev, curr in reversed(transitions):
        np.copyto(
            states[prev], states[curr], where=keep_state[states[curr], columns[prev]]
        )
    return states[packed_idx]


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-grams as parallel word index and feature arrays, plus each word's letter count per script.

    Non-letters are treated as word boundaries, which may appear at the start or end of an n-gram.
    """
    line = " ".join(
        ["", *pc.utf8_lower(words.cast(pa.string())).to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(
        (line + " " * _LONGEST_NGRAM).encode("utf-32-le"), np.uint32
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    char_to_word = np.cumsum(code_points == ord(" ")) - 1
    symbols = np.where(is_letter, code_points, np.uint32(ord(" ")))

    word_indices, features = [], []
    hashes = np.ones(len(line), np.uint32)
    within_word = np.ones(len(line), bool)
    has_letter = np.zeros(len(line), bool)
    for offset in range(_LONGEST_NGRAM):
        window = slice(offset, offset + len(line))
        hashes = (hashes ^ (hashes >> 15) ^ symbols[window]) * np.uint32(0x9E3779B1)
        has_letter |= is_letter[window]
        ngram_starts = np.flatnonzero(within_word & has_letter)
        word_indices.append(char_to_word[ngram_starts])
        features.append(hashes[ngram_starts] >> (32 - FEATURE_BITS))
        within_word &= is_letter[window] | (offset == 0)

    flat_indices = char_to_word[is_letter] * _SCRIPTS + _lookup_scripts(
        code_points[is_letter]
    )
    script_counts = np.bincount(flat_indices, minlength=len(words) * _SCRIPTS).reshape(
        -1, _SCRIPTS
    )
    return np.concatenate(word_indices), np.concatenate(features), script_counts


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            lookup_table[first : last + 1] = script_id
    return lookup_table[code_points]


def _count_features(batches: Batches) -> Batches:
    """Count n-grams per chunk and language. Letter counts per script are appended as extra features."""
    for batch in chunk_batches(batches):
        for language in batch["lang"].unique():
            words = TokenizedTexts.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ).values.value_counts()
            word_indices, features, script_counts = _extract_features(
                words.field("values")
            )
            word_counts = words.field("counts").to_numpy()
            counts = np.concatenate(
                [
                    np.bincount(features, word_counts[word_indices], 1 << FEATURE_BITS),
                    word_counts @ script_counts,
                ]
            )
            observed = np.flatnonzero(counts).astype(np.int32)
            labels = pa.repeat(language.as_py(), len(observed))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "feature": observed,
                    "n": counts[observed].astype(np.float64),
                }
            )


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert ``byte_offsets`` in the ``texts`` buffer to code point offsets from the start of each text."""
    data, text_offsets = to_byte_buffer(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = text_offsets[text_indices]
    continuation_counts = np.searchsorted(
        continuations, byte_offsets
    ) - np.searchsorted(continuations, text_starts)
    return (byte_offsets - text_starts - continuation_counts).astype(np.int32)
