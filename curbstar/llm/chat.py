"""Apply a chat template to multimodal conversations, producing training text, a loss mask and attachment references.

    <turn>user
    What is on this sign? <image 0></turn>
    <turn>assistant
    No parking.</turn>

A visitor flattens each turn's content parts in order. Text is escaped only where it could be mistaken for template
markup. Each attachment is replaced by a numbered placeholder and recorded with its position, its URI and the
number of tokens the model's encoder will expand it to.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbstar.llm.bpe import make_text_encoder
from curbstar.llm.tasks import ship_library, sanitize_text
from curbstar.llm.vocabularies import ByteRanks
from curbstar.operators.joins import lookup_join
from curbstar.operators.numbering import add_row_number
from curbstar.storage.scratch import materialize, temporary_folder

TRAINED_ROLE = "assistant"
TURNS_PER_SEGMENT = 1000
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_FORMATTED_SCHEMA = (
    "text string, n_turns bigint, n_tokens bigint, loss_spans array<struct<start int, end int>>, "
    "attachments array<struct<type string, uri string, start int, end int, n_tokens bigint>>"
)
_ENTITIES = {"<": "&lt;", "&": "&amp;", "\n": "&#10;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _ENTITIES.items()}
_NEEDS_ESCAPE = re.compile(
    r"<(?=/?turn>|(?:image|audio|document|attachment) [0-9]+>)|&(?=lt;|amp;|#10;)"
)
_ENTITY = re.compile("|".join(_ENTITY_TO_CHAR))
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)
_SEGMENTS_PER_BATCH = 256
_TURN_ORDER = ("turn", "role", "parts")


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachments. An attachment of unknown type or size costs ``unknown_tokens``."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 1024
    unknown_tokens: int = 1


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(lambda match: _ENTITIES[match[0]], text)


def unescape(text: str) -> str:
    return _ENTITY.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs, leaving attachment placeholders in the text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class PartVisitor:
    """Flattens turns into one string. Offsets are in code points; tokens are counted per written fragment."""

    def __init__(self, count_tokens: Callable[[str], int], costs: TokenCosts) -> None:
        self._count_tokens = count_tokens
        self._costs = costs
        self._written = []
        self._length = 0
        self._tokens = 0
        self._turns = 0
        self._loss_spans, self._attachments = [], []
        # Buffer text parts before escaping, since a control string may span adjacent parts.
        self._pending, self._is_trained = [], False

    def visit_turn(self, role: str, parts: list[dict]) -> None:
        self._turns += 1
        self._is_trained = role == TRAINED_ROLE
        self._write("<turn>" + escape(role).replace("\n", _ENTITIES["\n"]) + "\n")
        for part in parts:
            self.visit(part)
        self._flush()
        self._write("</turn>\n")

    def visit(self, part: dict) -> None:
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        handlers.get(part["type"] or "text", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self._pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        grid_w, grid_h = (
            math.ceil(max(part[dim] or 0, 0) / self._costs.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, grid_w * grid_h)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio", part, (part["seconds"] or 0) * self._costs.tokens_per_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, (part["pages"] or 0) * self._costs.tokens_per_page
        )

    def visit_other(self, part: dict) -> None:
        self._attach("attachment", part, 0)

    def result(self) -> dict:
        return {
            "text": "".join(self._written),
            "n_turns": self._turns,
            "n_tokens": self._tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, attachment_type: str, part: dict, token_cost: float) -> None:
        self._flush()
        n_tokens = (
            math.ceil(token_cost)
            if 0 < token_cost < 2**53
            else self._costs.unknown_tokens
        )
        span = self._write(f"<{attachment_type} {len(self._attachments)}>", n_tokens)
        self._attachments.append(
            {"type": part["type"], "uri": part["uri"], "n_tokens": n_tokens, **span}
        )

    def _flush(self) -> None:
        if text := "".join(self._pending):
            span = self._write(escape(text))
            if self._is_trained:
                self._loss_spans.append(span)
        self._pending = []

    def _write(self, text: str, n_tokens: int | None = None) -> dict:
        self._written.append(text)
        self._length += len(text)
        self._tokens += self._count_tokens(text) if n_tokens is None else n_tokens
        return {"start": self._length - len(text), "end": self._length}


def text_parts(text: str | Column = "text") -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text").alias("type"), sanitize_text(text).alias("text")))


def format_conversations(
    turns: DataFrame,
    parts: Column,
    vocabulary: ByteRanks,
    costs: TokenCosts = TokenCosts(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn`` and ``role``; ``parts`` is an array of structs with any of ``PART_FIELDS``.

    Each conversation produces one row per ``segment`` of ``turns_per_segment`` turn numbers, which distributes long
    conversations across tasks. A segment that exceeds this size because of duplicate turn numbers is split into rows
    with a zero-based ``piece`` index. Each row contains ``text``, ``n_turns``, ``n_tokens`` (including attachment
    tokens), ``loss_spans`` covering the assistant's text, and ``attachments`` in placeholder order.

    Null roles, texts and parts are treated as empty, and the part type defaults to text. Null turn numbers sort last,
    in a null segment. Ties are broken by role and content, and duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Text is never truncated. Other columns are ignored.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be positive")
    ship_library(turns.sparkSession)
    result_type = DataType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def format_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = make_text_encoder(vocabulary)

        def format_segment(segment: list[dict]) -> dict:
            visitor = PartVisitor(lambda text: len(encode(text)), costs)
            for turn in segment:
                visitor.visit_turn(turn["role"], turn["parts"] or [])
            return visitor.result()

        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                yield pa.array(
                    map(
                        format_segment,
                        batch.slice(start, _SEGMENTS_PER_BATCH).to_pylist(),
                    ),
                    arrow_type,
                )

    df = turns.select(
        "conv_id", "turn", sanitize_text("role").alias("role"), parts.alias("parts")
    )
    df = df.withColumns(
        {
            "segment": floor(col("turn") / turns_per_segment),
            "parts": _normalize_parts(df),
        }
    )
    grouped_turns = _split_large_segments(df, turns_per_segment).groupBy(
        "conv_id", "segment", "piece"
    )
    segments = grouped_turns.agg(
        sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    )
    formatted_df = segments.withColumn(
        "result", arrow_udf(format_segments, result_type)("turns")
    )
    return formatted_df.select("conv_id", "segment", "piece", "result.*")


def _split_large_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``piece`` index that splits segments into at most ``max_turns`` turns each. Only oversized ones are sorted."""
    keyed_df = df.withColumn("key", struct("conv_id", "segment"))
    skewed_keys = materialize(
        keyed_df.groupBy("key").count().where(col("count") > max_turns).select("key")
    )
    default_piece = lit(0).cast("bigint")
    if skewed_keys.isEmpty():
        return df.withColumn("piece", default_piece)
    with temporary_folder(df.sparkSession) as temp_dir:
        # Materialize a unique tie-breaker so the sort can partition exact duplicates deterministically across retries.
        skewed_df = lookup_join(keyed_df, skewed_keys, ["key"], "left_semi").withColumn(
            "serial", monotonically_increasing_id()
        )
        ranked_df = add_row_number(
            materialize(skewed_df, temp_dir), ["key", *_TURN_ORDER, "serial"], "place"
        )
    offsets = materialize(ranked_df.groupBy("key").agg(F.min("place").alias("start")))
    split_df = lookup_join(ranked_df, offsets, ["key"]).withColumn(
        "piece", expr(f"(place - start) div {max_turns:d}")
    )
    unsplit_df = lookup_join(keyed_df, skewed_keys, ["key"], "left_anti").withColumn(
        "piece", default_piece
    )
    return unsplit_df.select(*df.columns, "piece").union(
        split_df.select(*df.columns, "piece")
    )


def _normalize_parts(df: DataFrame) -> Column:
    """Conform the structs in ``parts`` to the ``PART_FIELDS`` schema, filling missing fields with null."""
    input_fields = df.schema["parts"].dataType.elementType.names

    def normalize_part(part: Column) -> Column:
        values = {
            name: part[name] if name in input_fields else lit(None)
            for name in PART_FIELDS
        }
        return struct(
            *(
                values[name].cast(data_type).alias(name)
                for name, data_type in PART_FIELDS.items()
            )
        )

    return transform("parts", normalize_part)
