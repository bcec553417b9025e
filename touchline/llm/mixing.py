"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time
is the source's cumulative word count divided by its target. Sorting by finish time interleaves the
sources, so every contiguous range of the mix has the target proportions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from touchline.functions.numbers import null_to_zero, total
from touchline.llm.expressions import word_count
from touchline.llm.rows import row_key, select_rows_by_key
from touchline.operators.joins import join_lookup
from touchline.operators.ranking import with_partitioned_running_totals
from touchline.operators.reshape import make_struct
from touchline.sources.scratch import MaterializeFn, materialize, workspace

_CONTENT_COLUMNS = ("text", "source")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = documents.select(_source_key()).distinct()
    ranked = with_partitioned_running_totals(sources, [], ["source"], {"place": lit(1)})
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return ranked.select(col("source.name").alias("source"), weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan that mixes sources according to ``weights``.

    Returns one row per document: doc_id, size, source_size, target, taken, positions and row_key.

    The word budget, ``budget`` times the total word count, is allocated by ``weights``, a table of
    (source, weight). Each ``target`` is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed. Null is treated as a regular source. A source with no words or no
    positive weight contributes nothing. If a source has several weights, the largest is used.

    ``positions`` holds the document's 1-based positions in the mix, and ``taken`` is the total
    number of words it contributes. Documents are never split, so a source misses its target by
    less than its longest document; the mix never exceeds the budget. The plan is deterministic for
    a given input and seed.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be at least 1"
        )
    with workspace(documents.sparkSession) as save:
        # The row ID affects ordering only as a tiebreaker between identical rows.
        doc_sizes = save(
            documents.select(
                row_key(_CONTENT_COLUMNS),
                _source_key(),
                word_count("text").alias("size"),
            ).withColumn("row", monotonically_increasing_id())
        )
        sources = save(_join_source_weights(doc_sizes, weights))
        word_budget = budget * sources.agg(total("source_size")).first()[0]
        docs_with_targets = save(
            join_lookup(
                doc_sizes,
                _allocate_source_targets(sources, word_budget, max_epochs),
                ["source"],
                "inner",
            )
        )
        positions = (
            _build_schedule(docs_with_targets, word_budget, max_epochs, seed, save)
            .groupBy("row")
            .agg(sort_array(collect_list("position")).alias("positions"))
        )
        plan = docs_with_targets.join(positions, "row", "left").withColumn(
            "positions", coalesce("positions", array())
        )
        sampled_words = (col("size") * F.size("positions")).alias("taken")
        return materialize(
            plan.select(
                "row_key.doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "positions",
                "row_key",
            )
        )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``documents`` once for every position it has in ``plan``."""
    return select_rows_by_key(
        documents, plan.select("row_key", explode("positions")), _CONTENT_COLUMNS
    )


def _source_key() -> Column:
    """Build a non-null join key for the source that sorts the null source last."""
    return make_struct(is_null=col("source").isNull(), name=col("source")).alias(
        "source"
    )


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = weights.filter(col("weight") > 0).groupBy(_source_key())
    max_weights = positive_weights.agg(F.max("weight").cast("double").alias("weight"))
    return sizes.join(max_weights, "source", "left").withColumn(
        "weight", null_to_zero("weight")
    )


def _allocate_source_targets(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Increases the words per unit of weight until uncapped sources cover the remaining budget.
    """
    cap = max_epochs * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        capped_words, uncapped_weight = sources.agg(
            total(when(is_capped, cap)),
            total(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (word_budget - capped_words) / float(uncapped_weight))
            <= level
        ):
            target = least(cap.cast("double"), level * weight)
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _build_schedule(
    docs_with_targets: DataFrame,
    word_budget: float,
    max_epochs: int,
    seed: int,
    save: MaterializeFn,
) -> DataFrame:
    """Return (row, position) for each document occurrence scheduled within the word budget."""
    size, target = col("size"), col("target")
    sort_keys = ["epoch", "draw", "row"]
    queued = (
        docs_with_targets.filter(target > 0)
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "row_key"))
        .select("source", *sort_keys, "size", "target")
    )
    finish_times = (
        with_partitioned_running_totals(
            queued, ["source"], sort_keys, {"served": size}, save
        )
        .filter(col("served") - size < target)
        .select((col("served") / target).alias("finish"), *sort_keys, "size")
    )
    increments = {"position": lit(1), "spent": size}
    schedule = with_partitioned_running_totals(
        finish_times, [], ["finish", *sort_keys], increments, save
    )
    return schedule.filter(col("spent") <= word_budget).select("row", "position")
