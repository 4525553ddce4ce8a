"""Text statistics (counts and ratios) used by the quality operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from shelfwatch.llm.texts import Words, to_struct_array, byte_class, map_texts

REPEAT_WINDOW_WORDS = 3

# Character classes to count. Each character is matched by its leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
}
_SENTENCE_END = byte_class(rb"[.!?]")

COUNT_FIELDS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_sentences",
    "n_marked_words",
)

# Maps each ratio name to its (numerator, denominator) count fields.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "marked_word_share": ("n_marked_words", "n_words"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text; all are 0 for null.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. Blank
    lines are ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts words covered by a word trigram that occurs at least twice. ``n_stutters`` counts words
    equal to the next word, ``n_sentences`` words ending in one of ``.!?``, and ``n_marked_words``
    words ending in any ASCII punctuation.
    """
    return map_texts(text, _count, ", ".join(f"{name} long" for name in COUNT_FIELDS))


def ratios(counts: Column) -> dict[str, Column]:
    """Compute ``RATIOS`` from a ``text_counts`` struct; all are 0 for a text with no words."""
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _count(texts: list[bytes]) -> pa.Array:
    words = Words(texts)
    hashes = words.hashes()
    last_bytes = np.frombuffer(words.data, np.uint8)[words.ends - 1].tobytes()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts],
        np.int64,
    ).reshape(-1, 256)

    def count_words_ending_in(alphabet: bytes) -> np.ndarray:
        return words.count(np.frombuffer(last_bytes.translate(alphabet), bool))

    return to_struct_array(
        n_words=words.counts,
        **{
            name: byte_counts[:, np.frombuffer(alphabet, bool)].sum(axis=1)
            for name, alphabet in _CHARACTER_CLASSES.items()
        },
        n_lines=pa.array(map(len, lines_per_text), pa.int64()),
        n_dup_lines=pa.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], pa.int64()
        ),
        n_repeat_words=words.count(words.repeats(hashes, REPEAT_WINDOW_WORDS)),
        n_stutters=words.count(
            (hashes == np.roll(hashes, -1)) & words.has_following(1)
        ),
        n_sentences=count_words_ending_in(_SENTENCE_END),
        n_marked_words=count_words_ending_in(_CHARACTER_CLASSES["n_punctuation"]),
    )
