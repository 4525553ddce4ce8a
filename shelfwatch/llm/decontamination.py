"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised to words: A-Z are lower-cased, and every other ASCII character that is not a
letter or digit is a delimiter. The automaton indexes every sliding window of words in every
benchmark item. Its alphabet encodes the benchmark vocabulary as two symbols per word, which makes
it several times smaller than a character-level automaton and maps match positions to word indices.
Documents are scanned within their partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    col,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from shelfwatch.functions.barriers import pushdown_barrier
from shelfwatch.llm.frames import unique_column_name, with_struct_fields
from shelfwatch.llm.texts import Words, to_struct_array, byte_class, map_texts
from shelfwatch.sources.folders import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
MAX_WINDOWS = 250_000

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ALPHABET = byte_class(_WORD_CHARACTER.encode())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """Annotate each row with the overlap between its full ``text`` and the ``benchmark`` items.

    Each of an item's ``fields``, such as its question and answer, is split into windows of
    ``window_words`` words, or a single window if it is shorter. These columns are added or
    overwritten: ``n_words``; ``n_hit``, the number of words covered by a match; ``item_ids``,
    sorted as strings; ``spans``, the matched passages as half-open ranges of words and of code
    points in the original text; and ``contaminated``, true if there is a match and at least
    ``threshold_percent`` percent of the words are covered.

    Each broadcast automaton is limited to roughly ``max_windows`` windows. Larger benchmarks are
    processed in multiple passes, with the same result.

    Null and empty texts in either table have no words. Rows are evaluated independently, regardless
    of their ids. Items that share an ``item_id`` count as one; items with a null ``item_id`` match
    but are not listed. An empty benchmark matches nothing.
    """
    matches_col = unique_column_name()
    scanned = _with_matches(
        docs,
        build_benchmark_windows(benchmark, fields, window_words),
        max_windows,
        matches_col,
    )
    return with_struct_fields(
        scanned, _contamination_result(col(matches_col), threshold_percent)
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the others unchanged."""
    matches_col = unique_column_name()
    scanned = _with_matches(
        docs,
        build_benchmark_windows(benchmark, fields, window_words),
        max_windows,
        matches_col,
    )
    return scanned.filter(
        ~_contamination_result(col(matches_col), threshold_percent)["contaminated"]
    ).drop(matches_col)


def build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct pairs of ``item_id`` (string) and ``window`` (array of normalised words)."""
    lowered = translate("field", _UPPER, _UPPER.lower())
    words = regexp_extract_all(lowered, lit(f"{_WORD_CHARACTER}+"), 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded_field = explode(array(*fields)).alias("field")
    return (
        benchmark.select(col("item_id").cast("string"), exploded_field)
        .select("item_id", pushdown_barrier(words.alias("words")))
        .filter(size("words") > 0)
        .select("item_id", "words", explode(starts).alias("start"))
        .select("item_id", F.slice("words", col("start"), window_words).alias("window"))
        .distinct()
    )


class Matcher:
    """Aho-Corasick matcher built from the output of ``build_benchmark_windows``."""

    def __init__(self, windows: pa.Table):
        word_lists = windows["window"].combine_chunks()
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        self.vocabulary = words.dictionary
        encoded = self._spell(words.indices.to_numpy())
        ends = 2 * np.cumsum(word_lists.value_lengths().to_numpy())
        ids_by_pattern = defaultdict(set)
        for item_id, start, end in zip(
            windows["item_id"].to_pylist(), np.r_[0, ends], ends
        ):
            ids_by_pattern[encoded[start:end]].add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.windows = [
            (len(pattern) // 2, ids - {None}) for pattern, ids in ids_by_pattern.items()
        ]
        for window_id, pattern in enumerate(ids_by_pattern):
            self.automaton.add_word(pattern, window_id)
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return one ``_MATCHES_SCHEMA`` struct per text."""
        words = Words(texts, _ALPHABET, lower=True)
        encoded = self._spell(self._look_up(words))
        item_ids, spans = [], []
        for text_index, (start, end) in enumerate(zip(words.first, words.first[1:])):
            matches = (
                list(self.automaton.iter(encoded[2 * start : 2 * end]))
                if self.windows
                else []
            )
            window_ids = {window_id for _, window_id in matches}
            item_ids.append(
                list(
                    set().union(
                        *(self.windows[window_id][1] for window_id in window_ids)
                    )
                )
            )
            spans.append(self._spans(matches, words, text_index) if matches else [])
        span_type = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
        return to_struct_array(
            n_words=words.counts,
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=pa.array(spans, pa.list_(span_type)),
        )

    def _look_up(self, words: Words) -> np.ndarray:
        """Map words to vocabulary ids; out-of-vocabulary words share the next unused id."""
        offsets = np.r_[0, np.column_stack([words.starts, words.ends]).ravel()]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        word_ids = pc.index_in(gaps_and_words[1::2], self.vocabulary)
        return word_ids.fill_null(len(self.vocabulary)).to_numpy()

    def _spell(self, word_ids: np.ndarray) -> str:
        """Encode each word as two symbols from disjoint ranges, so no match can start mid-word."""
        base = isqrt(len(self.vocabulary)) + 1
        symbols = np.column_stack([1 + base + word_ids // base, 1 + word_ids % base])
        return symbols.astype("<u4").tobytes().decode("utf-32-le")

    def _spans(
        self, matches: list[tuple[int, int]], words: Words, text_index: int
    ) -> list[tuple]:
        """Return a text's maximal runs of matched words, with their original code point offsets."""
        hit_mask = np.zeros(words.counts[text_index], np.int8)
        for last_symbol, window_id in matches:
            end = last_symbol // 2 + 1
            hit_mask[end - self.windows[window_id][0] : end] = 1
        runs = np.flatnonzero(np.diff(hit_mask, prepend=0, append=0)).reshape(-1, 2)
        first = words.first[text_index] + runs[:, 0]
        last = words.first[text_index] + runs[:, 1] - 1
        offsets = (
            np.column_stack([words.starts[first], words.ends[last]])
            - words.text_starts[text_index]
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.texts[text_index], np.uint8) >> 6 == 2
        )
        offsets -= np.searchsorted(continuation_offsets, offsets)
        return list(map(tuple, np.hstack([runs, offsets]).tolist()))


def _with_matches(
    docs: DataFrame, windows: DataFrame, max_windows: int, output_col: str
) -> DataFrame:
    """Add a ``_MATCHES_SCHEMA`` struct to ``docs`` as ``output_col``."""
    n_batches = max(1, ceil(windows.count() / max_windows))
    for batch_index in range(n_batches):
        batch_windows = windows.filter(
            pmod(xxhash64("item_id", "window"), lit(n_batches)) == batch_index
        )
        matches = map_texts(
            col("text"), Matcher(batch_windows.toArrow()).scan, _MATCHES_SCHEMA
        )
        if batch_index == 0:
            docs = docs.withColumn(output_col, matches)
        else:
            # Materialize between passes so a task does not hold all automata in memory at once.
            batch_col = unique_column_name()
            docs = materialize(docs).withColumn(batch_col, matches)
            docs = docs.withColumn(
                output_col, _merge_matches(col(output_col), col(batch_col))
            ).drop(batch_col)
    return docs


def _merge_matches(matches: Column, new_matches: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        ends = [
            greatest(last[field], span[field]).alias(field)
            for field in ("end_word", "end")
        ]
        extended_span = struct(
            last["first_word"].alias("first_word"),
            ends[0],
            last["start"].alias("start"),
            ends[1],
        )
        return when(
            span["first_word"] <= last["end_word"],
            array_append(F.slice(acc, 1, size(acc) - 1), extended_span),
        ).otherwise(array_append(acc, span))

    spans = array_sort(concat(matches["spans"], new_matches["spans"]))
    return struct(
        matches["n_words"].alias("n_words"),
        array_union(matches["item_ids"], new_matches["item_ids"]).alias("item_ids"),
        aggregate(spans, array().cast(_SPANS_SCHEMA), merge_span).alias("spans"),
    )


def _contamination_result(matches: Column, threshold_percent: int) -> Column:
    n_hit = aggregate(
        matches["spans"],
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    return struct(
        matches["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        array_sort(matches["item_ids"]).alias("item_ids"),
        matches["spans"].alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * matches["n_words"])).alias(
            "contaminated"
        ),
    )
