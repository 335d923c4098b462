"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish time
is its queue's cumulative size divided by the source's target. Sorting by finish time keeps the
sources at their target proportions throughout the stream, and the mix is the prefix of that stream
up to the budget. Only sizes and keys are sorted, using range partitioning, so a skewed source spans
many tasks and no text is shuffled until the mix is known.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import MAX_RANGES, with_exclusive_prefix_sum
from skyledger.operators.row_ids import with_positions
from skyledger.storage.scratch import materialize, scratch_folder


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return a ``weight`` per ``source``, cycling ``pattern`` in code point order, nulls last."""
    sources = documents.select(
        F.col("source").isNull().alias("is_unknown"), "source"
    ).distinct()
    ranked = with_positions(sources, ["is_unknown", "source"])
    weights = F.lit([float(weight) for weight in pattern])
    weight_index = (F.col("position") % len(pattern)).cast("int")
    return ranked.select("source", F.get(weights, weight_index).alias("weight"))


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``schedule`` has one row per sampled copy of a document, with its ``epoch``, its virtual
    ``finish`` time and its ``offset``, the cumulative size of all preceding rows in the stream.
    """

    documents: DataFrame
    sized: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Report each document's size, source size and target, sampled size and copy count."""
        copy_counts = self.schedule.groupBy("key").agg(F.count("*").alias("copies"))
        joined = _join_targets(self.sized, self.targets).join(
            copy_counts, "key", "left"
        )
        copies = F.coalesce("copies", F.lit(0))
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def rows(self, partition_size: int = 2_000_000) -> DataFrame:
        """Return the sampled documents with all their columns, in schedule order.

        Partition ids are derived from offsets, so sorting the texts needs no sampling pass.
        """
        keyed = self.documents.select(
            _document_key().alias("key"), F.struct("*").alias("document")
        )
        if not self.sized.filter("repeats > 1").isEmpty():
            keyed = keyed.dropDuplicates(["key"])
        sort_columns = ("offset", "finish", "key")
        sampled = keyed.join(self.schedule.select(*sort_columns), "key")

        last_offset = self.schedule.agg(F.max("offset")).first()[0] or 0
        step = max(partition_size, last_offset // MAX_RANGES + 1)
        partitioned = sampled.repartitionById(
            last_offset // step + 1, F.expr(f"int(offset div {step})")
        )
        return partitioned.sortWithinPartitions(*sort_columns).select("document.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Mix ``documents`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    The budget is ``budget_share`` times the corpus's total ``size`` (word count by default). Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight. Documents are never split: each is included if its midpoint falls within the budget.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null
    or empty text has size 0. Rows are deduplicated by id (null-safe), source and text. Ties are
    broken by row content, so the result is deterministic. Empty input produces an empty mix. Other
    columns are only passed through by :meth:`MixResult.rows`.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share cannot be negative, and max_epochs must be positive"
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = documents.select(
        _document_key().alias("key"), "doc_id", "source", size.alias("size")
    )
    doc_sizes = doc_sizes.groupBy("key", "doc_id", "source")
    doc_sizes = materialize(
        doc_sizes.agg(F.max("size").alias("size"), F.count("*").alias("repeats"))
    )
    targets, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_epochs
    )

    with scratch_folder(documents.sparkSession, "mix") as scratch:
        epochs = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)))
        queued = doc_sizes.drop("repeats").withColumn("epoch", epochs)
        queued = queued.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
        queued = with_exclusive_prefix_sum(
            queued, ["source", "epoch", "lot", "key"], "size", scratch
        )

        queue_start = math.ceil(max_epochs) * F.col("earlier_sources")
        cumulative_size = F.col("total_before") + F.col("size") - queue_start
        is_eligible = (F.col("target") > 0) & (
            cumulative_size <= max_epochs * F.col("source_size")
        )
        finish_time = F.try_divide(cumulative_size, F.col("target")).alias("finish")
        eligible = _join_targets(queued, targets).filter(is_eligible)
        eligible = eligible.select(
            "key", "doc_id", "source", "size", "epoch", finish_time
        )

        stream = with_exclusive_prefix_sum(
            eligible, ["finish", "key", "epoch"], "size", scratch
        )
        schedule = stream.filter(F.col("total_before") + F.col("size") / 2 <= budget)
        schedule = materialize(schedule.withColumnRenamed("total_before", "offset"))
    return MixResult(documents, doc_sizes, targets, schedule)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> tuple[DataFrame, float]:
    """Return each source's size and target, along with the total budget."""
    combined = doc_sizes.select("source", "size").unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    weight = F.greatest(F.nanvl(F.max("weight"), F.lit(0.0)), F.lit(0.0)).alias(
        "weight"
    )
    sources = combined.groupBy("source").agg(F.sum("size").alias("source_size"), weight)
    sources = with_exclusive_prefix_sum(
        sources.dropna(subset="source_size"), ["source"], "source_size"
    )
    sources = materialize(sources.withColumnRenamed("total_before", "earlier_sources"))

    # Water-filling: raise the level (size per unit of weight) until no more sources hit their cap.
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        budget = budget_share * (total_size or 0)
        next_level = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return (
                sources.withColumn("target", F.least(F.col("weight") * level, cap)),
                budget,
            )
        level = next_level


def _join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.withColumnRenamed("source", "target_source")
    return df.join(targets, F.col("source").eqNullSafe(F.col("target_source")))


def _document_key() -> Column:
    content_hash = F.xxhash64("source", F.col("source").isNull(), "text")
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(content_hash))
