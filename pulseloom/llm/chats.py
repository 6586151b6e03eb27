"""Convert chat logs to training text, dropping intermediate snapshots of each conversation.

A chat service logs the full history with every request, so a conversation of ten turns also
appears as conversations of two, four, six and eight. A rolling hash identifies every prefix of
every conversation. A conversation whose full hash matches a proper prefix of another is a snapshot,
and an anti-join removes it before any text is shuffled.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`; other columns are ignored.

- Rows with a null `conv_id` are dropped, and identical rows are deduplicated.
- A null text is treated as empty, a null role becomes `unknown`, and a null `turn` sorts last.
- `turn` is used only for ordering. Distinct messages with the same `turn` are ordered by hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.timeline import Aggregate, Frame, Timeline, count
from pulseloom.plans.joins import broadcast_if_small
from pulseloom.plans.reuse import materialize
from pulseloom.storage import Location, scratch_folder

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024

_MAX_LONG = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
_PREFIX_HASH_COLUMNS = ["prefix_1", "prefix_2"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `divider`, text, `closing`, `between`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"


def find_snapshots(turns_df: DataFrame) -> DataFrame:
    """Return `n_turns` and a `status` of `snapshot`, `copy` or `maximal` for each `conv_id`.

    A snapshot is a prefix of a longer conversation. Among identical conversations that are not
    snapshots, the one with the smallest id is maximal and the others are copies.
    """
    with scratch_folder(turns_df.sparkSession) as scratch_dir:
        return materialize(
            _classify_conversations(
                _compute_prefix_hashes(_normalise_turns(turns_df), scratch_dir),
                scratch_dir,
            )
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render maximal conversations as `conv_id`, `part`, `n_turns`, `text` and `trained_spans`.

    Each conversation produces one row (part 0) unless it has more than `turns_per_part` turns, in
    which case it is split into several parts to bound task memory. `trained_spans` is the loss
    mask: the `start` and `end` offsets, in code points, of each message from the trained role,
    including its closing token.
    """
    messages_df = _normalise_turns(turns_df)
    with scratch_folder(turns_df.sparkSession) as scratch_dir:
        prefixes_df = _compute_prefix_hashes(messages_df, scratch_dir)
        statuses_df = _classify_conversations(prefixes_df, scratch_dir)
        dropped_ids_df = materialize(
            statuses_df.where("status != 'maximal'").select("conv_id")
        )
        part_index = F.floor((F.col("position") - 1) / turns_per_part)
        overflow_df = materialize(
            prefixes_df.select(*_TURN_KEY, part_index.alias("part")).where("part > 0")
        )
    maximal_df = messages_df.join(broadcast_if_small(dropped_ids_df), "conv_id", "anti")
    with_part_df = maximal_df.join(
        broadcast_if_small(overflow_df), _TURN_KEY, "left"
    ).fillna({"part": 0})
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    parts_df = with_part_df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    rendered_turns = F.transform("turns", lambda turn: _render_turn(turn, template))
    return parts_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        _compute_loss_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _normalise_turns(turns_df: DataFrame) -> DataFrame:
    messages_df = turns_df.where(F.isnotnull("conv_id")).select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_LONG)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return messages_df.withColumn(
        "digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    )


def _compute_prefix_hashes(messages_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Compute each turn's `position` and a 128-bit hash of the conversation up to that turn.

    The rolling hash is a cumulative XOR over hashes of message and position. XOR is associative,
    so `Timeline` can split a very long conversation into segments.
    """

    def build_rolling_hash(hash_col: str) -> Aggregate:
        turn_hash = F.xxhash64(F.lit(hash_col), "position", "digest")
        return Aggregate(
            turn_hash,
            Frame.SO_FAR,
            F.bit_xor,
            lambda a, b: a.bitwiseXOR(F.zeroifnull(b)),
        )

    turn_keys_df = materialize(messages_df.select(*_TURN_KEY).distinct(), scratch_dir)
    timeline = Timeline.of(turn_keys_df, ["conv_id"], ["turn", "digest"])
    numbered_timeline = timeline.aggregate(position=count(), n_turns=count(Frame.ALL))
    return materialize(
        numbered_timeline.aggregate(
            **{name: build_rolling_hash(name) for name in _PREFIX_HASH_COLUMNS}
        ).rows,
        scratch_dir,
    )


def _classify_conversations(prefixes_df: DataFrame, scratch_dir: Location) -> DataFrame:
    full_hashes_df = prefixes_df.where("position = n_turns").select(
        "conv_id", "n_turns", *_PREFIX_HASH_COLUMNS
    )
    # Deduplicate both sides on the join key first, as millions of conversations may share a prefix.
    proper_prefixes_df = (
        prefixes_df.where("position < n_turns").select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    min_ids_df = full_hashes_df.groupBy(*_PREFIX_HASH_COLUMNS).agg(
        F.min("conv_id").alias("first")
    )
    maximal_df = materialize(
        min_ids_df.join(proper_prefixes_df, _PREFIX_HASH_COLUMNS, "anti"), scratch_dir
    )
    status = (
        F.when(F.isnull("first"), "snapshot")
        .when(F.col("first") == F.col("conv_id"), "maximal")
        .otherwise("copy")
    )
    joined_df = full_hashes_df.join(maximal_df, _PREFIX_HASH_COLUMNS, "left")
    return joined_df.select("conv_id", "n_turns", status.alias("status"))


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.divider))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.closing + template.between)
    return F.concat(_render_header(turn, template), turn["text"], suffix)


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closing)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.between)).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]
