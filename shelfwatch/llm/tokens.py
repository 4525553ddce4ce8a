"""Tokenise documents and split them into pieces that fit the training sequence length."""

import os
from codecs import charmap_decode
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwatch.llm.texts import byte_class, chunks

TOKEN_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_ARROW_TYPE = pa.struct(
    dict(doc_id="int64", piece="int32", start="int64", length="int64", ids="binary")
)
_CHUNKS_PER_VOCABULARY = 48
_WORD_BATCH_SIZE = 1000
_LETTER = byte_class(rb"[A-Za-z]")
_OTHER_ASCII = byte_class(rb"[^A-Za-z\x80-\xFF]")
# Excludes the leading UTF-8 byte of every whitespace character.
_KNOWN_NON_SPACE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
# A byte-level vocabulary maps these bytes to code points starting at U+0100, and all other bytes to
# their Latin-1 characters.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece can be
    shorter than ``max_tokens``. The tokenizer file is read on the driver and broadcast.

    A null or empty text produces one piece containing only ``eos_id``. Rows are split
    independently, even if their ids are null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        eos_bytes = np.array(eos_id, TOKEN_TYPE).tobytes()
        doc_ids = deque()

        def iter_text_chunks() -> Iterator[list[bytes]]:
            for batch in batches:
                doc_ids.extend(batch["doc_id"].to_pylist())
                yield from chunks(batch["text"])

        for text_chunks in batched(iter_text_chunks(), _CHUNKS_PER_VOCABULARY):
            for encoded in encode(tokenizer, text_chunks):
                rows = ((doc_ids.popleft(), ids + eos_bytes) for ids in encoded)
                pieces = [
                    (doc_id, *piece)
                    for doc_id, ids in rows
                    for piece in _split_into_pieces(ids, max_tokens)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, _PIECE_ARROW_TYPE)
                )
        pa.default_memory_pool().release_unused()

    text = make_valid_utf8("text").cast("binary").alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenise_partition, _PIECES_SCHEMA
    )


def encode(
    tokenizer: Tokenizer, text_chunks: Sequence[list[bytes]]
) -> Iterator[list[bytes]]:
    """Yield one list per chunk, holding each text's token ids as packed ``TOKEN_TYPE`` bytes.

    Byte-level tokens never cross a word boundary, so each distinct word across all chunks is
    encoded only once. This is several times faster and produces the same ids.
    """
    if not _respects_word_boundaries(tokenizer):
        yield from (
            [_encode_text(tokenizer, text) for text in texts] for texts in text_chunks
        )
        return
    word_offsets, words = zip(*map(_split_words, text_chunks))
    words = pa.chunked_array(words).unify_dictionaries().chunks
    encoded_words = pa.array(_encode_words(tokenizer, words[0].dictionary), pa.binary())
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    for texts, offsets, chunk_words in zip(
        text_chunks, word_offsets, words, strict=True
    ):
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, encoded_words.take(chunk_words.indices)),
            b"",
        )
        yield [
            (
                _encode_text(tokenizer, text)
                if any(token in text for token in added_tokens)
                else ids
            )
            for text, ids in zip(texts, encoded_texts.to_pylist())
        ]


def _split_words(texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each text's offset into the word array, and the dictionary-encoded words."""
    data = b"".join(texts)
    text_boundaries = np.cumsum([0, *map(len, texts)])
    boundaries = np.sort(
        np.r_[text_boundaries, _find_word_boundaries(data)], kind="stable"
    )
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return np.searchsorted(boundaries, text_boundaries), words.dictionary_encode()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[bytes]:
    """Yield each word's token ids. Alphabetic words skip pre-tokenisation and use BPE directly."""
    apply_bpe = tokenizer.model.tokenize
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        for word in words[start : start + _WORD_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        ):
            if word.decode().removeprefix(" ").isalpha():
                tokens = apply_bpe(charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0])
                yield pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            else:
                yield _encode_text(tokenizer, word)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    )
    return (
        is_plain_byte_level
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Find interior offsets no token spans: after an ASCII word or before a word-leading space."""
    is_letter, is_other_ascii, is_non_space = (
        np.frombuffer(data.translate(alphabet), bool)
        for alphabet in (_LETTER, _OTHER_ASCII, _KNOWN_NON_SPACE)
    )
    is_leading_space = (np.frombuffer(data, np.uint8)[1:-1] == ord(" ")) & is_non_space[
        2:
    ]
    return np.flatnonzero(is_letter[:-2] & is_other_ascii[1:-1] | is_leading_space) + 1


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    [encoding] = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_TYPE).tobytes()


def _split_into_pieces(
    ids: bytes, max_tokens: int
) -> Iterator[tuple[int, int, int, bytes]]:
    bytes_per_token = TOKEN_TYPE.itemsize
    n_tokens = len(ids) // bytes_per_token
    ends = range(n_tokens % max_tokens or max_tokens, n_tokens + 1, max_tokens)
    for piece, (start, end) in enumerate(pairwise([0, *ends])):
        yield piece, start, end - start, ids[
            bytes_per_token * start : bytes_per_token * end
        ]
