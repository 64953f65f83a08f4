"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton recognizes every substring of a language's reference text. Each document is
greedily split into the longest phrases that the automaton recognizes. Cross entropy is estimated as
phrases per byte times the log of the reference length, and the language that minimizes it is chosen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    create_map,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from firmlake.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    slices,
    unpack,
)
from firmlake.llm.frames import typed_column, require_positive

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 256
# An automaton has fewer than two states per byte, so this limit keeps state ids within 16 bits.
MAX_REFERENCE_BYTES = 32_000

# Texts are parsed in full, vectorized across segments of this size. Each one starts a new phrase.
SEGMENT_BYTES = 1024
_SPACE = 0x20
_OVERSAMPLING = 4


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as a transition table in which a mismatch starts a new phrase.

    ``table`` has one row per state, and ``symbols`` maps each byte to a column. Row 0 is the
    initial state. With n columns, the first n rows are reached only on the first byte of a phrase.
    """

    symbols: np.ndarray
    table: np.ndarray
    bits_per_phrase: float

    @staticmethod
    def of(text: str) -> SuffixAutomaton:
        """Normalize a reference text and build its automaton. Unseen bytes map to column 0."""
        reference = normalize(pa.array([text]))[1][:MAX_REFERENCE_BYTES]
        alphabet = np.unique(reference)
        width = len(alphabet) + 1
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = np.arange(1, width)
        transitions = _build_suffix_automaton(symbols[reference].tolist())
        table = np.tile(
            np.arange(width, dtype=np.uint16), (width + len(transitions), 1)
        )
        for state, targets in enumerate(transitions):
            for symbol, target in targets.items():
                table[width + state, symbol] = width + target
        table[1:width] = table[table[width, 1:]]
        return SuffixAutomaton(symbols, table, math.log2(len(reference) + 1))

    def count_phrases(self, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment.

        The input is column-major: ``columns[offsets[i]:offsets[i + 1]]`` holds the i-th byte of
        every segment that has one.
        """
        symbols = self.symbols[columns]
        width = np.int32(self.table.shape[1])
        states = np.zeros(offsets[1], np.uint16)
        phrase_counts = np.zeros(offsets[1], np.uint16)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            states = self.table.take(states[: end - start] * width + symbols[start:end])
            phrase_counts[: end - start] += states < width
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier defined by one reference text per language."""

    references: dict[str, str]

    @cached_property
    def automata(self) -> dict[str, SuffixAutomaton]:
        """The automaton for each language, sorted by language name."""
        return {
            lang: SuffixAutomaton.of(text)
            for lang, text in sorted(self.references.items())
        }

    def parse(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized text lengths and a (text, language) matrix of phrase counts."""
        offsets, data = normalize(texts)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), segment_counts)
        starts = offsets[text_indices] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        sizes = np.minimum(offsets[text_indices + 1] - starts, SEGMENT_BYTES)
        order = np.argsort(-sizes, kind="stable")
        text_indices, starts, sizes = text_indices[order], starts[order], sizes[order]
        active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=1)))
        columns = np.concatenate(
            [data[starts[:n] + pos] for pos, n in enumerate(active_counts.tolist())]
        )
        phrase_counts = np.zeros((len(texts), len(self.automata)))
        for lang_index, automaton in enumerate(self.automata.values()):
            phrases_per_segment = automaton.count_phrases(
                columns, lengths_to_offsets(active_counts)
            )
            phrase_counts[:, lang_index] = np.bincount(
                text_indices, phrases_per_segment, len(texts)
            )
        return lengths, phrase_counts

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return (lang, score, fit) for each text. See ``detect_language`` for the fields."""
        best = np.full(len(texts), len(self.automata))
        score = np.zeros(len(texts))
        fit = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        if self.automata and has_letter.true_count:
            mask = has_letter.to_numpy(zero_copy_only=False)
            lengths, phrase_counts = self.parse(texts.filter(has_letter))
            bits = np.array(
                [automaton.bits_per_phrase for automaton in self.automata.values()]
            )
            cost = phrase_counts * bits / bits.max()
            best[mask] = cost.argmin(axis=1)
            score[mask] = 1 / np.exp(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            fit[mask] = (
                1 - phrase_counts[np.arange(len(phrase_counts)), best[mask]] / lengths
            )
        labels = pa.array([*self.automata, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(best), score, fit], ["lang", "score", "fit"]
        )


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (offsets, bytes) of the lowercased texts, with one space around and between words.

    Non-letter ASCII characters are treated as spaces so markup and numbers do not bias the result.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    offsets, data = unpack(pc.binary_join_element_wise("", lowered, "", " "))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return (
        np.searchsorted(positions, offsets),
        np.where(in_word, data, _SPACE)[positions],
    )


def fit_language_model(
    labeled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    examples_per_language: int = 120,
    example_chars: int = 250,
) -> LanguageModel:
    """Build each language's reference text from a bounded sample of the labeled texts.

    A reference consists of up to ``examples_per_language`` distinct excerpts of ``example_chars``
    characters, each from the middle of a text. Sampling is hash-based, so row order, partitioning
    and duplicates do not affect it. Excerpts without a label or a letter are ignored. At most
    ``MAX_REFERENCE_BYTES`` of a reference are used, which gives an automaton of about 3 MB.
    """
    require_positive(
        examples_per_language=examples_per_language, example_chars=example_chars
    )
    text = make_valid_utf8(typed_column(text_col, "string"))
    start = greatest(lit(0), floor((length(text) - example_chars) / 2)).cast("int") + 1
    examples = (
        labeled_df.select(
            typed_column(lang_col, "string"), substr(text, start, lit(example_chars))
        )
        .toDF("lang", "excerpt")
        .filter(col("lang").isNotNull() & col("excerpt").rlike(LETTER))
        .withColumn("draw", shiftrightunsigned(xxhash64("excerpt"), 11) / 2**53)
    )
    lang_counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel({})
    distinct_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sample_window = Window.partitionBy("lang").orderBy("draw", "excerpt")
    references = (
        examples.filter(
            col("draw") * distinct_count < _OVERSAMPLING * examples_per_language + 100
        )
        .distinct()
        .withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= examples_per_language)
        .groupBy("lang")
        .agg(
            array_join(sort_array(collect_list(struct("rank", "excerpt"))).excerpt, " ")
        )
    )
    return LanguageModel(dict(references.collect()))


def detect_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a (lang, score, fit) struct computed over the full text, without a shuffle.

    ``score`` is the confidence relative to the other languages: a softmax based on normalized
    phrase counts. ``fit`` is the absolute similarity to the language: the fraction of bytes that
    continue a phrase, about 0.8 for prose and near 0 for a different script. Ties go to the
    language name that sorts first. If the text is null or has no letters, or the model is empty,
    the result is ``und`` with zero score and fit.
    """
    broadcast = spark.sparkContext.broadcast({"references": model.references})

    def predict(texts: pa.Array) -> pa.Array:
        # Only the references are broadcast. Each worker builds the automata once and caches them
        # in the broadcast value.
        model = broadcast.value.setdefault(
            "model", LanguageModel(broadcast.value["references"])
        )
        chunks = slices(byte_lengths(texts)) if len(texts) else [slice(0)]
        return pa.concat_arrays([model.predict(texts[chunk]) for chunk in chunks])

    # Marked nondeterministic so that a filter on the result does not evaluate the UDF again.
    predict_udf = arrow_udf(
        predict, "lang string, score double, fit double"
    ).asNondeterministic()
    return predict_udf(make_valid_utf8(text.cast("string")))


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions, using the online construction of Blumer et al. (1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
