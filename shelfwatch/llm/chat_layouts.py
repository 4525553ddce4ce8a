"""Normalise JSON records in various prompt, instruction and message layouts into canonical turns.

A record's schema fingerprint is a hash of its set of nested field paths. Each distinct fingerprint
is matched against the declared layouts once, and each record is then parsed with the matching
layout. All logic uses native Spark expressions; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfwatch.functions.barriers import pushdown_barrier
from shelfwatch.llm.frames import broadcast_if_small
from shelfwatch.sources.folders import materialize

MAX_PATH_DEPTH = 3
TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_ADDED_COLUMNS = ("fingerprint", "layout", "turns")


@dataclass(frozen=True)
class Turn:
    """Concatenates non-empty ``fields`` into a turn. The first is required unless ``optional``."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def paths(self) -> list[str]:
        return [] if self.optional else [self.fields[0]]

    def read(self, record: Column) -> Column:
        texts = array_remove(
            array(*[_extract_text(record, name) for name in self.fields]), ""
        )
        turns = array(_build_turn(lit(self.role), array_join(texts, "\n\n")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """Reads a turn per object in the array at ``path``. ``roles`` maps speaker names to roles."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.path}[].{name}" for name in (self.role_field, self.text_field)]

    def read(self, record: Column) -> Column:
        def parse_turn(item: Column) -> Column:
            role = speaker = _extract_text(item, self.role_field)
            for speaker_name, canonical_role in self.roles.items():
                role = when(speaker == speaker_name, canonical_role).otherwise(role)
            return _build_turn(role, _extract_text(item, self.text_field))

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    name: str
    parts: tuple[Turn | TurnList, ...]

    def paths(self) -> list[str]:
        return [path for part in self.parts for path in part.paths()]

    def read(self, record: Column) -> Column:
        return concat(*[part.read(record) for part in self.parts])


_SYSTEM_TURN = Turn("system", ("system",), optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}

# Common layouts in public instruction and chat datasets, in priority order.
LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnList("conversations", "from", "value", _SPEAKER_ROLES)),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "response",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
    ),
    Layout(
        "question",
        (_SYSTEM_TURN, Turn("user", ("question",)), Turn("assistant", ("answer",))),
    ),
)


def build_schema_catalogue(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``paths``, ``n_records`` and ``layout`` per ``fingerprint`` of the ``record`` column.

    ``layout`` is the first layout whose required paths are all present, or null if none matches.
    Extra fields are allowed.
    """
    paths_df = _parse_records(records.select("record")).select(
        field_paths(col("parsed")).alias("paths")
    )
    layout_matches = [
        when(size(array_except(lit(layout.paths()), "paths")) == 0, layout.name)
        for layout in layouts
    ]
    return (
        paths_df.groupBy("paths")
        .agg(count("*").alias("n_records"))
        .select(
            xxhash64("paths").alias("fingerprint"),
            "*",
            coalesce(*layout_matches).alias("layout"),
        )
    )


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text) for each JSON ``record``.

    Existing columns with these names are replaced. Null roles and texts become empty strings.
    Null, malformed and unmatched records are kept with null ``layout`` and ``turns`` so they can be
    counted or quarantined. Rows are converted independently, so duplicates are preserved.

    Spark's parser also treats a record as malformed if it contains a string of over 20 million
    characters or exceeds 128 MiB once parsed. ``collect_turns`` does not parse JSON and has neither
    limit.
    """
    catalogue_df = materialize(
        build_schema_catalogue(records, layouts).select("fingerprint", "layout")
    )
    parsed = col("parsed")
    turns = reduce(
        lambda acc, layout: acc.when(col("layout") == layout.name, layout.read(parsed)),
        layouts,
        when(col("layout").isNull(), lit(None).cast(TURNS_SCHEMA)),
    )
    return (
        _parse_records(records.drop(*_ADDED_COLUMNS))
        .select(
            "*", pushdown_barrier(xxhash64(field_paths(parsed)).alias("fingerprint"))
        )
        .join(broadcast_if_small(catalogue_df), "fingerprint", "left")
        .select("row.*", "fingerprint", "layout", turns.alias("turns"))
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into a ``conv_id, turns`` row per conversation.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicate rows produce duplicate turns, and rows with a null ID form a single
    conversation. Each conversation is collected into one value, so it must fit in a task's memory.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", role, text))
    )
    turns = transform(sorted_turns, lambda row: _build_turn(row["role"], row["text"]))
    return df.groupBy("conv_id").agg(turns.alias("turns"))


def field_paths(record: Column, max_depth: int = MAX_PATH_DEPTH) -> Column:
    """Return a variant's sorted field paths, such as ``messages[].role``, up to ``max_depth``."""
    return sort_array(array_distinct(_nested_paths(record, lit(""), max_depth)))


def _nested_paths(value: Column, prefix: Column, max_depth: int) -> Column:
    def get_entry_paths(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        if max_depth == 1:
            return array(path)
        items = entry["value"].try_cast("array<variant>")
        array_paths = transform(
            items, lambda item: _nested_paths(item, lit("[]."), max_depth - 1)
        )
        object_paths = _nested_paths(entry["value"], lit("."), max_depth - 1)
        child_paths = coalesce(array_distinct(flatten(array_paths)), object_paths)
        return array_prepend(
            transform(child_paths, lambda suffix: concat(path, suffix)), path
        )

    entries = map_entries(value.try_cast("map<string, variant>"))
    return coalesce(flatten(transform(entries, get_entry_paths)), array())


def _parse_records(records: DataFrame) -> DataFrame:
    parsed = try_parse_json("record").alias("parsed")
    return records.select(struct("*").alias("row"), pushdown_barrier(parsed))


def _extract_text(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
