"""Render conversations in a chat template with a loss mask, and parse the rendered text.

Consecutive turns with the same role share a block, in which each text keeps its own marker::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a text or role is escaped with a backslash after its ``<``, even if it already has
backslashes there. Escaped text therefore contains no markers, and removing one backslash restores
the original. Rendering and parsing use only Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind
from crawlgauge.llm.digests import digest_parts
from crawlgauge.llm.expressions import text_or_empty
from crawlgauge.operators.ordering import running_total
from crawlgauge.operators.skew import lookup, with_bloom_flag
from crawlgauge.sources.workspace import materialize

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
_MARKER_TAIL = r"(?=\\*+(?:/?turn|text)>)"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows with the chat template.

    The output schema is ``(conv_id, part, n_parts, formatted, loss_spans, open_role)``.
    ``loss_spans`` holds the ``(start, end)`` offsets in ``formatted`` of each ``trained_role``
    text, in code points and end-exclusive. Each conversation yields one row, unless it has more
    than ``turns_per_part`` turns, in which case it is split into rows with a zero-based ``part``.
    No task has to collect a huge conversation, even if its turns all share a number or are
    duplicates. Concatenating the parts gives the full text. A block may continue into the next
    part, whose ``open_role`` is then the block's role; it is null if the part starts a new block.

    Every input row is a turn, including duplicates. Turns are ordered by ``turn``, nulls last, with
    ties broken by role and text. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn = F.struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    # Bloom filter false positives are harmless: a short conversation still yields one part.
    flagged_turns = with_bloom_flag(
        turns.select("conv_id", turn.alias("one")), long_ids, "is_long"
    )
    is_long = F.col("is_long").eqNullSafe(True)
    parts = (
        flagged_turns.filter(~is_long)
        .groupBy("conv_id")
        .agg(F.collect_list("one").alias("turns"))
        .withColumns({"part": F.lit(0), "n_parts": F.lit(1)})
        .withColumns(
            dict.fromkeys(("role_before", "role_after"), F.lit(None).cast("string"))
        )
    )
    if not long_ids.isEmpty():
        parts = parts.unionByName(
            _split_into_parts(flagged_turns.filter(is_long), turns_per_part)
        )
    prev_role = F.col("role_before")
    next_role = F.col("role_after")

    def render(blocks: Column) -> Column:
        rendered = bind(
            _render_segments(blocks, trained_role, prev_role, next_role),
            _concat_segments,
        )
        return rendered.withField(
            "open_role", F.when(blocks[0].role == prev_role, prev_role)
        )

    rendered = bind(_merge_roles(_sort_turns(F.col("turns"))), render)
    return parts.select("conv_id", "part", "n_parts", F.inline(F.array(rendered)))


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse formatted text into an array of ``(role, text)`` turns.

    Turns that continue a block from the previous part get ``open_role``, or null if it is omitted.
    """

    def parse_block(fields: Column) -> Column:
        header_role = unescape(
            F.substring(fields[0], len(OPEN) + 1, F.length(fields[0]))
        )
        role = F.when(fields[0] != "", header_role).otherwise(open_role).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    blocks = F.split(formatted, CLOSE)
    return F.flatten(
        F.transform(blocks, lambda block: bind(F.split(block, TEXT), parse_block))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span.start + 1, span.end - span.start))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the ``format_conversations`` output.

    ``turns_sha256`` hashes ``role\\ntext\\n`` for every turn, and ``loss_sha256`` hashes the text
    in the loss spans. Multi-part conversations are hashed incrementally and never reassembled.
    """
    text, turns = F.col("formatted"), F.col("turns")
    serialized = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    texts = {"turns_sha256": F.array_join(serialized, ""), "loss_sha256": F.col("loss")}
    counts = {
        "n_turns": F.size(turns),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length(text),
    }
    parsed_cols = {
        "turns": parse_turns(text, F.col("open_role")),
        "loss": extract_loss_text(text, F.col("loss_spans")),
    }
    parts = formatted_df.withColumns(parsed_cols).select(
        "conv_id",
        "part",
        "n_parts",
        *(value.alias(name) for name, value in texts.items()),
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )
    is_single_part = F.col("n_parts") == 1
    short_df = parts.filter(is_single_part).withColumns(
        {name: F.sha2(name, 256) for name in texts}
    )
    long_df = digest_parts(
        parts.filter(~is_single_part), "conv_id", "part", list(texts), list(counts)
    )
    columns = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    ]
    return short_df.select(columns).union(long_df.select(columns))


def escape(text: Column) -> Column:
    """Escape any template markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_TAIL}", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_TAIL}", "<")


def _split_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Split conversations into ``(conv_id, part, turns, n_parts, role_before, role_after)`` rows.

    Every part except the last has ``part_size`` consecutive turns. Duplicate turns are shuffled as
    one row with a count, then expanded to the number of copies in each part. A part also receives
    its adjacent turns, with zero copies, to derive ``role_before`` and ``role_after``.
    """
    turn_counts = materialize(turns.groupBy("conv_id", "one").count())
    count = F.col("count")
    end = F.col("end")
    part = F.col("part")
    start = end - count
    n_copies = F.least(end, (part + 1) * part_size) - F.greatest(
        start, part * part_size
    )
    n_parts = F.ceil(F.sum(count) / part_size).cast("int").alias("n_parts")
    copies = F.transform(
        "shares", lambda entry: F.array_repeat(entry.one, entry.n_copies)
    )
    target_parts = F.sequence(
        F.floor((start - 1) / part_size), F.floor(end / part_size)
    )
    # Wrap the id in a struct to make the key null-safe.
    keyed_turns = turn_counts.withColumn("key", F.struct("conv_id"))
    parts = (
        running_total(keyed_turns, ["key"], _turn_sort_key(F.col("one")), count, "end")
        .withColumn("part", F.explode(target_parts))
        .groupBy("conv_id", "part")
        .agg(
            F.collect_list(
                F.struct("one", n_copies.cast("int").alias("n_copies"))
            ).alias("shares"),
            F.max(F.when(start < part * part_size, F.col("one.role"))).alias(
                "role_before"
            ),
            F.max(F.when(end > (part + 1) * part_size, F.col("one.role"))).alias(
                "role_after"
            ),
        )
        .withColumn("turns", F.flatten(copies))
    )
    part_indices = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
    part_counts = (
        turn_counts.groupBy("conv_id").agg(n_parts).withColumn("part", part_indices)
    )
    return lookup(parts, part_counts, ["conv_id", "part"]).select(
        "conv_id", part.cast("int"), "turns", "n_parts", "role_before", "role_after"
    )


def _turn_sort_key(turn: Column) -> list[Column]:
    """Return the sort key for a turn: turn number (nulls last), then role and text."""
    return [turn.turn.isNull(), turn]


def _sort_turns(turns: Column) -> Column:
    def with_sort_key(turn: Column) -> Column:
        return F.struct(
            *(
                key.alias(name)
                for key, name in zip(_turn_sort_key(turn), ("is_last", "one"))
            )
        )

    return F.sort_array(F.transform(turns, with_sort_key)).one


def _merge_roles(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` blocks."""

    def step(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended = last.withField("texts", F.array_append(last.texts, turn.text))
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        return F.when(
            last.role == turn.role,
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended),
        ).otherwise(F.array_append(blocks, new_block))

    return F.aggregate(
        turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), step
    )


def _render_segments(
    blocks: Column, trained_role: str, prev_role: Column, next_role: Column
) -> Column:
    """Render blocks as ``(chars, is_trained)`` segments, given the roles of any adjacent turns."""

    def segment(chars: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(chars.alias("chars"), F.lit(is_trained).alias("is_trained"))

    def render_block(block: Column, index: Column) -> Column:
        is_trained = block.role == trained_role
        texts = F.transform(
            block.texts,
            lambda text: F.array(
                segment(F.lit(TEXT)), segment(escape(text), is_trained)
            ),
        )
        is_open = (index == 0) & (block.role == prev_role)
        stays_open = (index == F.size(blocks) - 1) & (block.role == next_role)
        header = segment(
            F.when(is_open, "").otherwise(F.concat(F.lit(OPEN), escape(block.role)))
        )
        footer = segment(F.when(stays_open, "").otherwise(CLOSE))
        return F.concat(F.array(header), F.flatten(texts), F.array(footer))

    return F.flatten(F.transform(blocks, render_block))


def _concat_segments(pieces: Column) -> Column:
    def step(acc: Column, segment: Column) -> Column:
        end = acc.end + F.length(segment.chars)
        appended = F.array_append(
            acc.spans, F.struct(acc.end.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.is_trained, appended).otherwise(acc.spans)
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    offsets = F.aggregate(
        pieces, F.struct(F.lit(0).alias("end"), empty_spans.alias("spans")), step
    )
    return F.struct(
        F.array_join(pieces.chars, "").alias("formatted"),
        offsets.spans.alias("loss_spans"),
    )
