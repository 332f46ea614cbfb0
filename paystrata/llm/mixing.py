"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in pseudorandom order, repeated once per epoch. A document's virtual
finish time is the cumulative size of its queue up to and including it, divided by the source's weight.
Scheduling by finish time keeps every prefix of the mix at the target proportions, and the mix ends when
the budget is exhausted.

Both running totals use range-sorted scans, so neither a very large source nor the global ordering is
processed by a single task. Texts are never shuffled: each document's copy count is derived from the
cutoff of its source's queue.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from paystrata.llm.corpus import (
    doc_id,
    label_column,
    sanitised_text,
    row_struct,
    word_count,
)
from paystrata.operators.keyed import join_null_safe
from paystrata.operators.ordered import (
    group_sum,
    running_count,
    running_sum,
    scan_in_order,
)
from paystrata.scratch import materialize, materialize_and_measure


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = (
        docs.select(label_column("source"))
        .distinct()
        .withColumn("unnamed", isnull("source"))
    )
    ranked = scan_in_order(
        materialize(sources), [], ["unnamed", "source"], place=running_count()
    )
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in pattern]), pattern_index).alias("weight"),
    )


def _shuffle_key(seed: int) -> Column:
    """Return a seeded pseudorandom sort key that orders the documents in a queue."""
    return xxhash64(lit(seed), doc_id(), sanitised_text()).alias("ticket")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``sources`` holds each source's ``source_size``, ``weight``, ``target`` and ``last`` scheduled position.
    ``schedule`` holds the scheduled entries: ``doc_id``, ``source``, ``epoch``, ``finish`` and ``served``,
    the cumulative size including that entry, which also defines the training order.
    """

    sources: DataFrame
    schedule: DataFrame
    sized: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = col("last.epoch") + (col("ticket") <= col("last.ticket")).cast("int")
        return join_null_safe(df, self.sources, ["source"]).withColumn(
            "copies", coalesce(copies, lit(0))
        )

    def shares(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, number of ``copies`` and total size ``taken``."""
        with_copies = self._with_copies(self.sized).withColumn(
            "taken", col("size") * col("copies")
        )
        return with_copies.select(
            "doc_id", "size", "source_size", "target", "taken", "copies", "source"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from, emitting each row once per copy with all its columns."""
        with_copies = self._with_copies(
            docs.select(row_struct(), label_column("source"), _shuffle_key(self.seed))
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever a source cannot supply within ``max_epochs``.

    Sources are exhausted in ascending order of capacity per unit weight. Assuming that only the first k are
    exhausted gives a lower bound on the allocation per unit weight, and the maximum over k is exact.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    ranked = scan_in_order(
        sources.filter(weight > 0).withColumn("runs_dry", capacity / weight),
        [],
        ["runs_dry", "source"],
        supply_so_far=running_sum(capacity),
        weight_so_far=running_sum(weight),
        all_weight=group_sum(weight),
    )
    remaining_budget = budget - (col("supply_so_far") - capacity)
    remaining_weight = col("all_weight") - col("weight_so_far") + weight
    size_per_weight = (
        ranked.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * size_per_weight)
    )


def _schedule_epochs(
    queues: DataFrame, sources: DataFrame, max_epochs: int
) -> DataFrame:
    """Emit each document once per epoch with its virtual ``finish`` time, until its source reaches its target."""
    cumulative_sizes = scan_in_order(
        queues, ["source"], ["ticket"], through=running_sum(col("size"))
    )
    end_offset = col("epoch") * col("source_size") + col("through")
    return (
        join_null_safe(cumulative_sizes, sources, ["source"])
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(end_offset - col("size") < col("target"))
        .select(
            "doc_id",
            "source",
            "epoch",
            "ticket",
            "size",
            (end_offset / col("weight")).alias("finish"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the total size, split by ``weights`` (``source``, ``weight``).

    ``size`` is the document size expression and defaults to the word count. Each document is sampled at most
    ``max_epochs`` times, and each source's contribution is within one of its documents of its target. The
    plan is deterministic for given rows and ``seed``, regardless of row order or partitioning.

    A null source is treated as its own source, and sources without a positive weight are excluded. Null or
    empty texts have size 0 and are sampled along with their neighbours in the queue. Rows with the same id,
    source and text are scheduled together; null ids are allowed. Other columns are ignored, and empty input
    produces an empty mix.
    """
    size = (
        word_count(sanitised_text())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    doc_sizes, metrics = materialize_and_measure(
        docs.select(
            doc_id(), label_column("source"), size.alias("size"), _shuffle_key(seed)
        ),
        total=F.sum("size"),
    )
    budget = float(share * (metrics["total"] or 0))

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(label_column("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(source_sizes, source_weights, ["source"], "left")
    sources = _allocate_budget(
        materialize(weighted.withColumn("weight", greatest("weight", lit(0.0)))),
        budget,
        max_epochs,
    )

    queues = doc_sizes.groupBy("source", "ticket").agg(
        F.min("doc_id").alias("doc_id"), F.sum("size").alias("size")
    )
    entries = materialize(_schedule_epochs(materialize(queues), sources, max_epochs))
    ordered_entries = scan_in_order(
        entries,
        [],
        ["finish", "source", "epoch", "ticket"],
        served=running_sum(col("size")),
    )
    schedule = ordered_entries.filter(col("served") <= budget)
    cutoffs = schedule.groupBy("source").agg(
        F.max(struct("epoch", "ticket")).alias("last")
    )
    sources_with_cutoffs = materialize(
        join_null_safe(sources, cutoffs, ["source"], "left")
    )
    return MixPlan(
        sources_with_cutoffs,
        schedule.select("doc_id", "source", "epoch", "finish", "served"),
        doc_sizes,
        seed,
    )
