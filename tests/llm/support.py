"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "bucket component count counts kept key n_words offset parts path piece rank row Score shard "
    "size target text_hash"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "One two THREE four",
    "ÉTÉ été x y \x00 \x1c 中文 😀😀 é",
    "line\n\nline\n line\nline\r\n \n \nline",
    "ha ha ha ha",
    "x" * 40 + "a " + "x" * 40 + "b " + "y" * 100_000,
    "it's  <|endoftext|> 12,5  \n\n  we'll   'tis a#b*c$ %&|<>",
    "1234 5678 !!!",
]


def prose(seed, words: int = 120, letters: str = "etaoinshrdlu") -> str:
    """Generate random words grouped into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    for i in range(words):
        word = "".join(rng.choices(letters, k=rng.randint(3, 8)))
        separator = ".\n" if i % 40 == 39 else ". " if i % 10 == 9 else " "
        parts.append((word.capitalize() if i % 10 == 0 else word) + separator)
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ][seed % 4]


def mutate_words(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_duplicate_rows(text: str, count: int) -> list[tuple]:
    """Return rows with unused ids, alternating exact duplicates and one-word edits of ``text``."""
    return [
        (10**9 + n, mutate_words(text, n, 1) if n % 2 else text) for n in range(count)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, an id with two texts and null ids."""
    duplicate_id_rows = [(50, prose(1)), (50, prose(1)), (51, prose(2)), (51, prose(3))]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, prose(4)),
        (None, None),
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_tables() -> dict[str, pa.Table]:
    question = prose("question", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        *map(junk, range(40)),
        prose(0),
        mutate_words(prose(1), 1, 1),
        f"{prose('host')} {question.upper()}",
        prose("long", 30_000),
    ]
    ids = pa.array(range(-3, len(texts) - 3), pa.int64())
    conflicting_columns = {name: ["mine"] * len(texts) for name in CONFLICTING_COLUMNS}
    languages = [(None, "xx", "xx")[i % 3] for i in range(len(texts))]
    low_quality_texts = set(map(junk, range(40)))
    quality = [
        None if text in EDGE_CASE_TEXTS else int(text not in low_quality_texts)
        for text in texts
    ]
    toxic = [(None, 0, 0, 1)[i % 4] for i in range(len(texts))]
    items = [
        (10, question),
        (9, question),
        (9, "two three"),
        (3, None),
        (4, "?!"),
        (5, "中文"),
    ]
    return {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "lang": languages} | conflicting_columns
        ),
        "labels": pa.table(
            {"doc_id": ids, "quality": quality, "toxic": toxic} | conflicting_columns
        ),
        "benchmark": pa.table(list(zip(*items)), ["item_id", "text"]),
        "pages": pa.table(
            {"page_id": ids, "url": languages, "html": texts} | conflicting_columns
        ),
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()
