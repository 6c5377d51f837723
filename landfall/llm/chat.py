"""Convert chat logs to training text with a loss mask, and parse the rendered text.

A log has one row per event. ``conv_id``, ``turn`` and ``message_id`` identify the message, ``seq``
orders the events, and ``kind`` determines how ``role`` and ``text`` are applied:

* ``message`` creates a message, and ``edit`` and ``regenerate`` replace its text;
* ``delta`` appends streamed text;
* ``delete`` removes the message until a later event recreates it.

Long conversations are split into *parts* of consecutive turns, which concatenate to the full text.
This spreads a very large conversation across tasks to limit skew, and shuffles the log only once.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import corpus

TURNS_PER_PART = 256

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEY_COLUMNS = ["conv_id", "part"]
_MESSAGE_KEY_COLUMNS = [*_PART_KEY_COLUMNS, "turn", "message_id"]
_LAST_PART = 2**63 - 1
_ESCAPE = "\\"
_DIGEST_COLUMNS = {
    "conv_id": pa.int64(),
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening`` role ``separator`` text ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker. Every marker in the output is thus a delimiter, so no message can inject a turn.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        suffixes = "".join(m[1:] for m in markers)
        is_nested = any(a in b for a, b in itertools.permutations(markers, 2))
        if is_nested or any(
            len(m) < 2 or m[0] in suffixes or _ESCAPE in m for m in markers
        ):
            raise ValueError(
                "markers need two characters, no backslash, and no way to overlap"
            )

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))
        for marker in astuple(self):
            text = F.replace(
                text, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:])
            )
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn."""
        for turn in formatted.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)


def reconstruct_messages(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events into final messages: conv_id, part, turn, message_id, role and text.

    Redelivered events are deduplicated. Ties on ``seq`` sort reset events first, then by kind and
    text; a null ``seq`` sorts first. Events of null or unknown kind are ignored. Each message takes
    the latest non-null role from any of its events. Null roles and texts become empty strings, null
    IDs are grouped like any other key, and null turns sort last.
    """
    turn = F.col("turn").cast("long")
    kind = F.col("kind")
    valid_df = events_df.filter(kind.isin("delta", *_RESET_EVENT_TYPES)).select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(turn / turns_per_part), F.lit(_LAST_PART)).alias("part"),
        turn,
        "message_id",
        F.col("role").cast("string"),
        F.struct(
            "seq",
            (kind == "delta").alias("adds"),
            "kind",
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).alias("event"),
    )
    event = F.col("event")
    last_reset = F.max(F.when(~event["adds"], event)).over(
        Window.partitionBy(*_MESSAGE_KEY_COLUMNS)
    )
    active_event = F.when(F.coalesce(event >= last_reset, F.lit(True)), event)
    role_event = F.when(F.col("role").isNotNull(), F.struct("event.seq", "role"))
    aggregated_df = (
        valid_df.repartition(*_PART_KEY_COLUMNS)
        .withColumn("standing", active_event)
        .groupBy(*_MESSAGE_KEY_COLUMNS)
        .agg(
            F.max(role_event).alias("named"),
            F.sort_array(F.collect_set("standing")).alias("events"),
        )
    )
    return aggregated_df.filter(F.col("events")[0]["kind"] != "delete").select(
        *_MESSAGE_KEY_COLUMNS,
        F.coalesce("named.role", F.lit("")).alias("role"),
        F.array_join("events.text", "").alias("text"),
    )


def render_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Return the formatted ``text`` and its ``loss_spans`` (in code points) per conv_id and part.

    Each span covers the escaped text of one ``loss_role`` message; its end is exclusive.
    Messages with the same turn number are all kept, ordered by role and text.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    turns_df = messages_df.withColumns(
        {"head": header, "body": template.escape(F.col("text"))}
    )
    turn_text = F.concat("head", "body", F.lit(template.closing))
    window = Window.partitionBy(*_PART_KEY_COLUMNS).orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    end_offset = F.sum(F.length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = turns_df.withColumn("end", end_offset - len(template.closing))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", turn_text.alias("piece")))
    )
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span)))
    return offsets_df.groupBy(*_PART_KEY_COLUMNS).agg(
        F.array_join(sorted_turns["piece"], "").alias("text"), spans.alias("loss_spans")
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse :func:`render_conversations` output and hash each conversation's turns and loss text.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256``
    covers the unescaped text in the loss spans. Hashing is sequential, so a conversation's parts
    stream through a single task in order, and only the running digests are kept in memory.
    """
    corpus.ship_library(formatted_df.sparkSession)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        conversations = itertools.groupby(parts, lambda row: row["conv_id"])
        digests = (
            _digest_conversation(conv_id, rows, template)
            for conv_id, rows in conversations
        )
        for rows in itertools.batched(digests, 10_000):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_DIGEST_COLUMNS))
            )

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY_COLUMNS)
        .mapInArrow(digest_partition, schema)
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
