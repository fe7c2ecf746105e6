r"""Format conversations for fine-tuning and compute their loss masks, using only Spark expressions.

Consecutive turns with the same role are merged into one message, each keeping its own `<text>` token:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A control token inside a text or role is escaped with a backslash after its `<`, as is any token that
already looks escaped: `</turn>` becomes `<\/turn>`, which in turn becomes `<\\/turn>`. This prevents
control token injection, leaves all other text unchanged, and lets `parse_turns` reverse the formatting exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import replicate_rows
from chartlake.operators.ordered import OrderedGroups, before
from chartlake.sources.scratch import materialize

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
PART_BYTES = 4 << 20

# Minimum size counted for each turn, which bounds the number of turns in a part.
_TURN_OVERHEAD_BYTES = 4 << 10

_CONTROL_TOKEN_PATTERN = r"\\*(?:turn|text|/turn)>"


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `formatted` and `loss_spans`.

    `loss_spans` holds the end-exclusive code point ranges of the trained role's texts. Each
    conversation produces one row (part 0) unless it exceeds `part_bytes`, counting each turn as at least
    4 KB. Larger conversations are split at turn boundaries into parts of about that size, numbered from 1,
    so no row or task has to hold an unbounded conversation. Concatenating the parts in order reproduces
    the unsplit text exactly. If a part starts mid-message, `open_role` holds that message's role.

    Null texts and roles are treated as empty strings, and a text is never split. Turns are ordered by
    `turn` (nulls last), then by role and text. Duplicate rows are kept, null `conv_id`s form a single
    conversation, other columns are ignored, and empty input produces no rows.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    turn = F.struct(F.col("turn").isNull().alias("is_last"), "turn", role, text)
    parts_df = _assign_parts(turns_df.select("conv_id", turn.alias("turn")), part_bytes)
    grouped = parts_df.groupBy("conv_id", "part", "open_role", "stays_open")
    sorted_turns_df = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    messages_df = sorted_turns_df.withColumn(
        "messages", _merge_consecutive_turns(F.col("turns"))
    )

    # Build a message's output fragments, each flagged with whether it counts toward the loss.
    def build_message_fragments(message: Column, index: Column) -> Column:
        def build_turn_fragments(turn_text: Column) -> Column:
            return F.array(
                _make_fragment(F.lit(TEXT)),
                _make_fragment(escape(turn_text), message["role"] == trained_role),
            )

        continues_previous_part = (index == 0) & F.col("open_role").isNotNull()
        continues_in_next_part = (index == F.size("messages") - 1) & F.col("stays_open")
        header = _make_fragment(
            F.when(continues_previous_part, "").otherwise(_role_header(message["role"]))
        )
        footer = _make_fragment(F.when(continues_in_next_part, "").otherwise(CLOSE))
        return F.concat(
            F.array(header),
            F.flatten(F.transform(message["texts"], build_turn_fragments)),
            F.array(footer),
        )

    fragments_df = messages_df.withColumn(
        "fragments", F.flatten(F.transform("messages", build_message_fragments))
    )
    formatted = F.array_join(F.col("fragments")["text"], "").alias("formatted")
    loss_spans = _compute_loss_spans(F.col("fragments")).alias("loss_spans")
    return fragments_df.select("conv_id", "part", formatted, loss_spans, "open_role")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<(?={_CONTROL_TOKEN_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?={_CONTROL_TOKEN_PATTERN})", "<")


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or a part with its `open_role`, back into an array of (`role`, `text`)."""

    def parse_message(fields: Column) -> Column:
        role = unescape(F.substr(fields[0], F.lit(len(OPEN) + 1)))
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    text_with_header = (
        formatted
        if open_role is None
        else F.concat_ws("", _role_header(open_role), formatted)
    )
    messages = F.transform(
        F.split(text_with_header, CLOSE), lambda message: F.split(message, TEXT)
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate all text covered by the loss mask.

    UTF-32 is fixed-width, so a span can be located without scanning the text. Each span is decoded with the
    last character of the preceding control token, since the decoder would treat a leading U+FEFF as a byte order mark.
    """

    def join_spans(utf32_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            prefixed_bytes = F.substr(
                utf32_bytes,
                4 * span["start"] - 3,
                4 * (span["end"] - span["start"] + 1),
            )
            return unescape(F.substr(F.decode(prefixed_bytes, "UTF-32"), F.lit(2)))

        return F.array_join(F.transform(loss_spans, decode_span), "")

    return F.transform(F.array(F.encode(formatted, "UTF-32")), join_spans)[0]


def _role_header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), escape(role))


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's `part`, with that part's `open_role` and `stays_open` (its last message continues in the next).

    Only oversized conversations need ranking, which is distributed across all tasks.
    """
    turn_bytes = F.greatest(
        F.octet_length("turn.text") + F.octet_length("turn.role"),
        F.lit(_TURN_OVERHEAD_BYTES),
    )
    totals_df = turns_df.groupBy(F.col("conv_id").alias("oversized")).agg(
        F.sum(turn_bytes).alias("total")
    )
    oversized_df = materialize(totals_df.where(F.col("total") > part_bytes))
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "open_role": F.lit(None).cast("string"),
        "stays_open": F.lit(False),
    }
    if oversized_df.isEmpty():
        return turns_df.withColumns(single_part_cols)

    join_condition = F.col("conv_id").eqNullSafe(F.col("oversized"))
    turn_counts_df = (
        turns_df.join(oversized_df, join_condition, "left_semi")
        .groupBy("conv_id", "turn")
        .count()
    )
    ordered_groups = OrderedGroups.of(
        materialize(turn_counts_df.withColumn("size", turn_bytes)),
        ["conv_id"],
        ["turn"],
    )
    ranked_groups = ordered_groups.annotate(
        offset=before(F.sum, F.col("size") * F.col("count"))
    )
    part = 1 + F.floor(
        (F.zeroifnull("offset") + F.col("size") * F.col("copy")) / part_bytes
    )
    parts_df = materialize(
        replicate_rows(ranked_groups.rows).select("conv_id", "turn", part.alias("part"))
    )
    with_boundaries_df = parts_df.join(
        materialize(_get_part_boundaries(parts_df)),
        F.struct("conv_id", "part") == F.col("seamed"),
    ).drop("seamed")
    return (
        turns_df.join(oversized_df, join_condition, "left_anti")
        .withColumns(single_part_cols)
        .unionByName(with_boundaries_df)
    )


def _get_part_boundaries(parts_df: DataFrame) -> DataFrame:
    """Determine whether each part's first and last messages continue across the boundaries with adjacent parts."""
    sort_key = F.col("turn").dropFields("text")
    boundary_roles_df = parts_df.groupBy("conv_id", "part").agg(
        F.min(sort_key)["role"].alias("first"), F.max(sort_key)["role"].alias("last")
    )
    window = Window.partitionBy("conv_id").orderBy("part")
    return boundary_roles_df.select(
        F.struct("conv_id", "part").alias("seamed"),
        F.when(F.lag("last").over(window) == F.col("first"), F.col("first")).alias(
            "open_role"
        ),
        F.lead("first").over(window).eqNullSafe(F.col("last")).alias("stays_open"),
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of consecutive turns with the same role into one message."""
    role_changes = F.transform(
        turns,
        lambda turn, i: F.when(
            ~turn["role"].eqNullSafe(F.get(turns, i - 1)["role"]), i
        ),
    )
    starts = F.array_compact(role_changes)

    def build_message(start: Column, end: Column) -> Column:
        message_turns = F.slice(
            turns, start + 1, F.coalesce(end, F.size(turns)) - start
        )
        return F.struct(
            turns[start]["role"].alias("role"), message_turns["text"].alias("texts")
        )

    return F.zip_with(starts, F.slice(starts, 2, F.size(turns)), build_message)


def _make_fragment(text: Column, is_trained: Column | None = None) -> Column:
    return F.struct(
        text.alias("text"),
        (F.lit(False) if is_trained is None else is_trained).alias("trained"),
    )


def _compute_loss_spans(fragments: Column) -> Column:
    """Compute the spans of the trained fragments. End offsets are a prefix sum whose stride doubles at each step."""

    def prefix_sum_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def build_span(fragment: Column, end: Column) -> Column:
        start = end - F.length(fragment["text"])
        return F.when(
            fragment["trained"], F.struct(start.alias("start"), end.alias("end"))
        )

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(fragments))) - 1)
    end_offsets = F.aggregate(
        steps,
        F.transform(fragments["text"], lambda text: F.length(text)),
        prefix_sum_step,
    )
    return F.array_compact(F.zip_with(fragments, end_offsets, build_span))
