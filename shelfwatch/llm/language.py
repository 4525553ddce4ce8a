"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Each filter cell has one bit per language, so a bitwise AND of an n-gram's cells tests membership
for all languages at once. A text is assigned the language with the highest n-gram hit rate, after
correcting for the filter's false positive rate.

An n-gram is four bytes of lower-cased UTF-8: a letter byte, the byte before and the two after it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from shelfwatch.llm.frames import with_struct_fields
from shelfwatch.llm.texts import to_struct_array, chunks, map_texts, sliding_int_view
from shelfwatch.sources.folders import materialize, scratch_scope

UNDETERMINED = "und"
CELL_BITS = 20
MIN_FREQUENCY = 1e-6
MIN_RELATIVE_FREQUENCY = 0.3

# Odd multipliers for the filter's multiply-shift hash functions.
_HASH_MULTIPLIERS = (0x2C1B3C6D, 0x5BD1E995)
# Lower-cases A-Z and maps non-letter ASCII characters to spaces.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 else code | 32 if chr(code).isalpha() else 32
    for code in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_COUNTING_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter where ``cells[s, c]`` is cell ``c`` for languages ``8 * s`` to ``8 * s + 7``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def hit_shares(self, texts: list[bytes]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        ngrams, counts = _ngrams(texts)
        cell_bits = self.cells.shape[1].bit_length() - 1
        probes = [
            (ngrams * np.uint32(multiplier)) >> np.uint32(32 - cell_bits)
            for multiplier in _HASH_MULTIPLIERS
        ]
        bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
        hits = []
        for cells in self.cells:
            masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
            histogram = np.bincount(
                bin_offsets + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits.append(histogram @ _BITS_OF_BYTE)
        hit_rates = (
            np.hstack(hits)[:, : len(self.languages)] / np.maximum(counts, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def identify(self, texts: list[bytes]) -> pa.Array:
        hit_rates = self.hit_shares(texts)
        predictions = pa.array(self.languages).take(hit_rates.argmax(axis=1))
        return to_struct_array(lang_pred=predictions, score=hit_rates.max(axis=1))


def train_language_filter(
    docs: DataFrame,
    cell_bits: int = CELL_BITS,
    min_frequency: float = MIN_FREQUENCY,
    min_relative_frequency: float = MIN_RELATIVE_FREQUENCY,
) -> LanguageFilter:
    """Build the filter from n-gram counts over the full ``text`` of every row with a ``lang``.

    An n-gram is added to a language if its frequency there is at least ``min_frequency`` and at
    least ``min_relative_frequency`` times its highest frequency in any language. This filters out
    noise from quotations and mislabelled rows. Only the filter, ``2 ** cell_bits`` bits per
    language, is collected to the driver.
    """
    lang = col("lang").cast("string")
    text = col("text").cast("binary")
    partial_counts = (
        docs.select(lang, text)
        .dropna()
        .mapInArrow(_count, "lang string, gram long, n long")
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = dict(sorted(counts.groupBy("lang").sum("n").collect()))
        cells = np.zeros((-(-len(totals) // 8), 2**cell_bits), np.uint8)
        if totals:
            lang_index = (array_position(lit(list(totals)), col("lang")) - 1).cast(
                "int"
            )
            frequency = col("n") / get(
                lit(list(map(float, totals.values()))), lang_index
            )
            max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
            threshold = greatest(
                lit(min_frequency), min_relative_frequency * max_frequency
            )
            flagged = counts.withColumns(
                {"number": lang_index, "is_typical": frequency >= threshold}
            )
            masks = _build_cell_masks(flagged.filter("is_typical"), cell_bits).toArrow()
            cells[masks["slice"].to_numpy(), masks["cell"].to_numpy()] = masks[
                "mask"
            ].to_numpy()
    fill_ratios = [
        np.mean(cells[lang_index // 8] >> lang_index % 8 & 1)
        for lang_index in range(len(totals))
    ]
    return LanguageFilter(
        tuple(totals), cells, np.power(fill_ratios, len(_HASH_MULTIPLIERS))
    )


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and its corrected hit rate, ``score``, using only the full ``text``.

    Existing columns with these names are replaced. Ties go to the first language by name. Texts
    that are null or contain no letters get ``und`` with score 0, as do all texts if the model has
    no languages.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, unknown)
    text = col("text")
    prediction = map_texts(text, model.identify, "lang_pred string, score double")
    return with_struct_fields(
        docs, when(text.rlike(r"\p{L}"), prediction).otherwise(unknown)
    )


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of ``texts`` as 32-bit integers, and the n-gram count per text."""
    data = b"  ".join([b"", *texts, b""]).translate(_CASE_FOLD_TABLE)
    starts = np.flatnonzero(np.frombuffer(data, np.uint8)[1:] != ord(" "))
    text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    return sliding_int_view(data + b"  ", "<u4")[starts], np.diff(
        np.searchsorted(starts, text_offsets)
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for texts in chunks(lang_texts, _COUNTING_CHUNK_BYTES):
                ngrams, counts = np.unique(_ngrams(texts)[0], return_counts=True)
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _build_cell_masks(lang_ngrams: DataFrame, cell_bits: int) -> DataFrame:
    """Hash each ``gram`` to set bit ``number`` (its language) in a ``mask`` per slice and cell."""
    probes = [
        shiftright((col("gram") * multiplier).bitwiseAND(2**32 - 1), 32 - cell_bits)
        for multiplier in _HASH_MULTIPLIERS
    ]
    return (
        lang_ngrams.select("number", explode(array(*probes)).alias("cell"))
        .groupBy(expr("number div 8").alias("slice"), "cell")
        .agg(bit_or(expr("shiftleft(1, number % 8)")).alias("mask"))
    )
