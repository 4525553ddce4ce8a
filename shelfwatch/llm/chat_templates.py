"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shelfwatch.functions.barriers import pushdown_barrier
from shelfwatch.functions.terms import or_zero


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening + role + separator + text + closing``.

    Roles and texts are escaped to prevent marker injection: a backslash is inserted after the first
    character of each ``control`` string and after each existing backslash. Every marker must
    contain a control string, and every control string must be at least two characters long.
    """

    opening: str
    separator: str
    closing: str
    control: tuple[str, ...]
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        markers_escapable = all(
            any(token in marker for token in self.control) for marker in markers
        )
        if not markers_escapable or any(
            len(token) < 2 or "\\" in token for token in self.control
        ):
            raise ValueError(
                "these control strings cannot keep a text from forging a marker"
            )

    def escape(self, text: Column) -> Column:
        control_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in self.control
        ]
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into unescaped turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = substr(rendered_turn, lit(len(self.opening) + 1))
            parts = split(body, re.escape(self.separator), 2)
            role, text = (self.unescape(get(parts, index)) for index in (0, 1))
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Concatenate the unescaped text of all ``loss_mask`` spans, with no separator."""

        def concat_spans(encoded_text: Column) -> Column:
            def extract_span(span: Column) -> Column:
                escaped = substr(encoded_text, span["start"] + 1, span["length"])
                return self.unescape(escaped.cast("string"))

            return array_join(transform(loss_mask, extract_span), "")

        # Wrap the text in a single-element array so it is encoded once rather than once per span.
        return transform(array(formatted.cast("binary")), concat_spans)[0]


# Uses role tags and an end-of-sequence token. Also escapes markers from other common templates.
ROLE_TAG_TEMPLATE = ChatTemplate(
    "<|", "|>\n", "</s>\n", ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
)


def format_chats(
    chats: DataFrame, template: ChatTemplate = ROLE_TAG_TEMPLATE
) -> DataFrame:
    """Render each row's ``turns`` into a ``formatted`` string and add its ``loss_mask``.

    The mask lists the zero-based ``start`` and the ``length``, in UTF-8 bytes, of the text of each
    turn in ``template.trained_roles``. Existing columns with these names are replaced. Null roles
    and texts are treated as empty. Both outputs are empty for empty ``turns`` and null for null.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        header = concat(
            lit(template.opening), template.escape(role), lit(template.separator)
        )
        is_trained_role = role.isin(*template.trained_roles).alias("loss")
        return struct(
            header.alias("head"), template.escape(text).alias("text"), is_trained_role
        )

    def build_loss_span(part: Column, end_offset: Column) -> Column:
        length = octet_length(part["text"])
        start = end_offset - len(template.closing.encode()) - length
        return when(part["loss"], struct(start.alias("start"), length.alias("length")))

    parts = transform("turns", render_turn).alias("parts")
    rendered_turns = transform(
        "parts", lambda p: concat(p["head"], p["text"], lit(template.closing))
    )
    end_offsets = _prefix_sums(transform(rendered_turns, octet_length), F.size("parts"))
    return (
        chats.drop("formatted", "loss_mask")
        .select(struct("*").alias("row"), pushdown_barrier(parts))
        .select(
            "row.*",
            pushdown_barrier(
                array_join(rendered_turns, "").alias("formatted"),
                array_compact(zip_with("parts", end_offsets, build_loss_span)).alias(
                    "loss_mask"
                ),
            ),
        )
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute inclusive prefix sums by recursive doubling, avoiding O(n^2) array appending."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + or_zero(get(sums, i - stride)))

    steps = sequence(lit(0), floor(log2(greatest(size, lit(1)))).cast("int"))
    return aggregate(steps, values, scan_step)
