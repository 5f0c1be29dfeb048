"""Mix sources to target weights with Pfair scheduling, using only DataFrame operations.

Each source is shuffled and split into equal-sized blocks. For weight `w`, block `j` (zero-based)
is released at slot `floor(j / w)` and due before slot `ceil((j + 1) / w)`. Each slot is assigned
to the released block with the earliest deadline. This meets every deadline, so after any `t` slots
a source's block count differs from `w * t` by less than one (Baruah, Cohen, Plaxton and Varvel,
"Proportionate Progress", 1996).

Weights are integer ticket counts, so the schedule repeats with a period equal to the total number
of tickets. Only one period is computed, and documents are joined to it to look up their slots.
A source whose weight is less than one ticket is scheduled only once per `every` periods.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spectadeck.llm.corpus import (
    deduplicate_by_doc_id,
    materialize,
    exclusive_running_sum,
)
from spectadeck.operators.joins import join_null_safe
from spectadeck.sources.scratch import ScratchDir

BLOCK_CHARS = 8192
# Ticket count of the largest source when weights are derived from sizes.
WEIGHT_RESOLUTION = 100
MAX_EXPLICIT_TICKETS = 1_000_000

# Hash each source into 2 ** _BUCKET_BITS buckets to limit each window partition to one bucket.
_BUCKET_BITS = 12
_FRAME_SLOTS = 256
_FRAMES_PER_TASK = 64
# Keeps slot numbers within 64 bits under extreme exponents.
_MIN_TARGET = 1e-9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    block_chars: int = BLOCK_CHARS,
    max_dry_share: float = 0.0,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Interleave the documents of all sources so that every prefix matches the target weights.

    `weights` are relative shares of characters. By default, a source's weight is its size to the
    power `exponent`, rounded to hundredths of the largest weight or, below that, to a unit fraction
    of one hundredth. The slots that such a low-weight source skips stay empty.

    Returns one row per document: `doc_id`, `source`, its `weight`, the document's `offset` in the
    shuffled source, the `block` in which it starts, and that block's `release`, `deadline` and
    `slot`. Sort by `slot` and `offset` to get the mixed order. Documents are never repeated, so
    exhausted sources leave their slots empty. `in_mix` flags the documents scheduled before the
    first source is exhausted, so every `weight` holds throughout the mix. The sources that would be
    exhausted first, up to `max_dry_share` of the unrounded weight, are down-weighted so that they
    do not end the mix early.

    A document's size is its character count plus one, so null and empty texts are scheduled too.
    Null sources are grouped as one source. A source that is missing from `weights` or has weight 0
    gets no slots; a weighted source without documents is ignored. Deadline ties are broken by
    higher weight, then by name. Rows with a null id are dropped, and the rest deduplicated by id.
    """
    doc_sizes = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        col(source).cast("string").alias("source"),
        (coalesce(length("text"), lit(0)).cast("long") + 1).alias("size"),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = materialize(doc_sizes, scratch)
        doc_offsets = materialize(_with_offsets(doc_sizes, seed))
        source_sizes = (
            doc_sizes.groupBy("source").agg(F.sum("size").alias("total")).coalesce(1)
        )
        if weights is None:
            weighted = _allocate_tickets_by_size(source_sizes, exponent)
        else:
            weighted = _allocate_tickets_by_weight(source_sizes, weights)
        weighted = weighted.withColumn("blocks", _ceil_div("total", block_chars))
        # With one row per source, this table is too small to be worth shuffling.
        sources = materialize(
            _throttle_scarce_sources(weighted, max_dry_share)
            if max_dry_share
            else weighted
        ).coalesce(1)
    period = sources.agg(F.sum("tickets")).first()[0] or 1
    schedule = materialize(_build_period_schedule(sources, period))

    def with_slots(blocks: DataFrame) -> DataFrame:
        blocks = blocks.withColumn("turn", expr("block % tickets"))
        scheduled = join_null_safe(blocks, schedule, ["source", "turn"], "left")
        return scheduled.withColumn(
            "slot", expr(f"(block div tickets) * every * {period} + phase")
        )

    cutoff = (
        with_slots(sources.withColumn("block", col("blocks")))
        .agg(F.min("slot"))
        .first()[0]
    )
    in_mix = col("slot").isNotNull() & (
        lit(True) if cutoff is None else col("slot") < cutoff
    )

    rates = sources.select("source", "tickets", "every")
    doc_rates = join_null_safe(doc_offsets, rates, ["source"], "left")
    return with_slots(
        doc_rates.withColumn("block", expr(f"offset div {block_chars:d}"))
    ).select(
        "doc_id",
        "source",
        expr(f"coalesce(tickets / (every * {period}), 0) AS weight"),
        "offset",
        "block",
        expr(f"(block * every * {period}) div tickets AS release"),
        _ceil_div(f"(block + 1) * every * {period}", "tickets").alias("deadline"),
        "slot",
        in_mix.alias("in_mix"),
    )


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `offset`: the total size of the preceding documents in the same shuffled source."""
    hashed = doc_sizes.withColumn("draw", xxhash64("doc_id", lit(seed)))
    bucket = struct("source", shiftright("draw", 64 - _BUCKET_BITS).alias("number"))
    hashed = hashed.withColumn("pile", bucket)
    buckets = hashed.groupBy("pile").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "pile",
        exclusive_running_sum("size", ["pile.source"], ["pile.number"]).alias("base"),
    )
    offset = col("base") + exclusive_running_sum("size", ["pile"], ["draw", "doc_id"])
    return hashed.join(buckets, "pile").select(
        "doc_id", "source", offset.alias("offset")
    )


def _throttle_scarce_sources(sources: DataFrame, max_share: float) -> DataFrame:
    """Down-weight the sources that are exhausted first, up to `max_share` of the total weight.

    They then last at least as long as the next source to be exhausted. The time to exhaustion
    (`lasts`) and the required duration (`horizon`) are measured in periods.
    """
    window = Window.orderBy("lasts")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exceeds_share = F.sum("target").over(window) > max_share * F.sum("target").over(
        full_window
    )
    min_unthrottled_duration = F.min(when(col("beyond"), col("lasts"))).over(
        full_window
    )
    throttled_cols = {
        "tickets": expr(
            "if(lasts < horizon, greatest(floor(blocks / horizon), 1), tickets)"
        ),
        "every": expr("if(lasts < horizon, ceil(horizon / blocks), every)"),
    }
    return (
        sources.withColumn("lasts", expr("blocks * every / tickets"))
        .withColumn("beyond", exceeds_share)
        .withColumn(
            "horizon",
            coalesce(min_unthrottled_duration, F.max("lasts").over(full_window)),
        )
        .withColumns(throttled_cols)
        .select(sources.columns)
    )


def _allocate_tickets_by_size(sizes: DataFrame, exponent: float) -> DataFrame:
    """Add each source's unrounded `target` and approximate it as `tickets` per `every` periods."""
    weight = F.pow("total", lit(exponent))
    target = WEIGHT_RESOLUTION * weight / F.max(weight).over(Window.partitionBy())
    return sizes.withColumn("target", greatest(target, lit(_MIN_TARGET))).selectExpr(
        "*",
        "bigint(greatest(round(target), 1)) AS tickets",
        "bigint(greatest(round(1 / target), 1)) AS every",
    )


def _allocate_tickets_by_weight(
    sizes: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Assign the smallest integer ticket counts that are exactly proportional to `weights`."""
    if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
        raise ValueError("Weights must not be negative, and one must be positive")
    shares = {
        name: Fraction(weight).limit_denominator(10**9)
        for name, weight in weights.items()
    }
    unit = Fraction(
        math.gcd(*(share.numerator for share in shares.values())),
        math.lcm(*(share.denominator for share in shares.values())),
    )
    if sum(shares.values()) > MAX_EXPLICIT_TICKETS * unit:
        raise ValueError(
            f"The weights need over {MAX_EXPLICIT_TICKETS} tickets; round them"
        )
    rows = [(name, int(share / unit)) for name, share in shares.items() if share]
    tickets = sizes.sparkSession.range(1).select(
        inline(array(*map(_ticket_entry, rows)))
    )
    rate_cols = {"target": col("tickets"), "every": lit(1).cast("long")}
    return join_null_safe(sizes, tickets, ["source"]).withColumns(rate_cols)


def _ticket_entry(entry: tuple[str | None, int]) -> Column:
    name, tickets = map(lit, entry)
    return struct(
        name.cast("string").alias("source"), tickets.cast("long").alias("tickets")
    )


def _build_period_schedule(sources: DataFrame, period: int) -> DataFrame:
    """Compute the slot within the period (`phase`) for each `source` and `turn`.

    Sources of equal weight have equal deadlines and are served round-robin, so the schedule is
    computed per weight class. The only scheduler state is the number of blocks served per class.
    A first pass records that state at the start of each frame, and the frames are then expanded
    in parallel. The cost scales with the number of tickets, not the number of documents.
    """
    classes = sources.groupBy("tickets").agg(count("*").alias("members"))
    sorted_classes = sort_array(collect_list(struct("tickets", "members")), asc=False)
    n_frames = -(-period // _FRAME_SLOTS)
    initial_state = expr("transform(classes, class -> 0L)")
    frame_states = _compute_scheduler_states(
        initial_state, lit(0), n_frames, _FRAME_SLOTS, period
    )
    frames = (
        classes.agg(sorted_classes.alias("classes"))
        .where("size(classes) > 0")
        .select("classes", posexplode(frame_states).alias("frame", "served"))
        .withColumn("first", col("frame").cast("long") * _FRAME_SLOTS)
        .where(col("first") < period)
        .repartition(-(-n_frames // _FRAMES_PER_TASK))
    )
    slot_states = _compute_scheduler_states(
        col("served"), col("first"), _FRAME_SLOTS - 1, 1, period
    )
    slots = (
        frames.select(
            "classes", "first", posexplode(slot_states).alias("step", "served")
        )
        .withColumn("phase", col("first") + col("step"))
        .where(col("phase") < period)
        .withColumn(
            "chosen", _earliest_deadline_index(col("served"), col("phase"), period)
        )
        .selectExpr(
            "phase",
            "classes[chosen].tickets AS tickets",
            "served[chosen] % classes[chosen].members AS member",
            "served[chosen] div classes[chosen].members AS turn",
        )
    )
    member_idx = row_number().over(Window.partitionBy("tickets").orderBy("source")) - 1
    members = sources.select(
        "source", "tickets", member_idx.cast("long").alias("member")
    )
    return members.join(slots, ["tickets", "member"]).select("source", "turn", "phase")


def _compute_scheduler_states(
    served: Column, first_slot: Column, n_steps: int, stride: int, period: int
) -> Column:
    """Return the state `served` at `first_slot` and after each of `n_steps` steps of `stride` slots."""

    def serve_slot(state: Column, slot: Column) -> Column:
        return transform(
            array(_earliest_deadline_index(state, slot, period)),
            lambda chosen: transform(
                state, lambda n, idx: n + (idx == chosen).cast("long")
            ),
        )[0]

    def append_next_state(states: Column, step: Column) -> Column:
        start = first_slot + step.cast("long") * stride
        slots = sequence(start, start + (stride - 1))
        return array_append(
            states, aggregate(slots, element_at(states, -1), serve_slot)
        )

    return aggregate(
        sequence(lit(0), lit(n_steps - 1)), array(served), append_next_state
    )


def _earliest_deadline_index(served: Column, slot: Column, period: int) -> Column:
    """Return the index in `classes` of the class whose next block is released and due first."""

    def build_sort_key(weight_class: Column, idx: Column) -> Column:
        tickets = weight_class["tickets"]
        block = call_function("div", served[idx], weight_class["members"])
        release = call_function("div", block * period, tickets)
        deadline = call_function("div", (block + 1) * period + tickets - 1, tickets)
        return when(
            release <= slot, struct(deadline.alias("deadline"), idx.alias("place"))
        )

    return array_min(transform("classes", build_sort_key))["place"]


def _ceil_div(dividend: str, divisor: str | int) -> Column:
    return expr(f"({dividend} + {divisor} - 1) div {divisor}")
