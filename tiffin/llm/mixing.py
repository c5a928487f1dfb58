"""Mix sources to target weights with weighted fair queueing, using only built-in SQL functions.

Each source is a queue of documents in seeded random order, repeated up to ``max_epochs`` times.
A document's virtual finish time is its source's cumulative word count, including that document, divided by
the source's target. The schedule is range-sorted by finish time and truncated at the word budget, so every
prefix of the mix matches the target proportions to within one document per source.

Only each document's source, hash and size are sorted. The cutoffs are joined back as one row per source, so
texts are not shuffled as long as Spark can broadcast those rows. No source is ever forced into a single task.

A null ``source`` is treated as a regular source. Null or empty texts have size 0 and use no budget. Duplicate
rows (same ID, source and text) are each counted and sampled equally often. Results are deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.llm.frames import unique_column_name, with_running_totals
from tiffin.llm.words import NON_SPACE_PATTERN
from tiffin.operators.grouping import summarize
from tiffin.session import apply_required_settings
from tiffin.storage.scratch import materialize

MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` has ``source``, ``source_size``, ``target`` and the cutoff ``last_turn``.

    ``turns`` is the schedule: ``source``, ``ticket`` (the sampling key), ``epoch`` and ``mix_position`` for
    each entry within the budget.
    """

    sizes: DataFrame
    sources: DataFrame
    turns: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``repeats`` and ``taken`` words, plus source totals."""
        planned_df = self._with_plan(self.sizes, "plan")
        return planned_df.withColumn(
            "repeats", _repeat_count(col("ticket"), col("plan.last_turn"))
        ).selectExpr(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            "size * repeats AS taken",
            "source",
            "repeats",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents unchanged, each repeated as many times as the plan specifies."""
        plan_col = unique_column_name(docs, "plan")
        epoch_col = unique_column_name(docs, "epoch")
        epochs = array_repeat(
            lit(0), _repeat_count(_sampling_key(self.seed), col(plan_col)["last_turn"])
        )
        return (
            self._with_plan(docs, plan_col)
            .withColumn(epoch_col, explode(epochs))
            .drop(plan_col, epoch_col)
        )

    def interleave(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``apply``, range-sorted into training order, with ``epoch`` and ``mix_position``.

        Both columns are zero-based and overwrite any of the same name; duplicate rows share a position. Every
        prefix of the result matches the target proportions. Unlike ``apply``, this shuffles the texts.
        """
        entry_col = unique_column_name(docs, "turn")
        entry = col(entry_col)
        join_condition = col("source").eqNullSafe(entry["source"]) & (
            _sampling_key(self.seed) == entry["ticket"]
        )
        joined_df = docs.join(
            self.turns.select(struct("*").alias(entry_col)), join_condition
        )
        scheduled_df = joined_df.withColumns(
            {column: entry[column] for column in ("epoch", "mix_position")}
        )
        return scheduled_df.drop(entry_col).orderBy("mix_position")

    def _with_plan(self, df: DataFrame, plan_col: str) -> DataFrame:
        plans_df = self.sources.select(struct("*").alias(plan_col))
        return df.join(
            plans_df, col("source").eqNullSafe(col(plan_col)["source"]), "left"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``. ``weights`` has ``source`` and ``weight`` columns.

    Targets are proportional to the weights but capped at ``max_epochs`` times a source's size; the excess is
    redistributed to the other sources by weight. Sources without a positive weight are not sampled.
    """
    apply_required_settings(docs.sparkSession)
    size = zeroifnull(regexp_count("text", lit(NON_SPACE_PATTERN))).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id", "source", _sampling_key(seed).alias("ticket"), size.alias("size")
        ),
        "sizes",
    )

    entries = summarize(sizes, ["source", "ticket"], size="sum(size)")
    queues = materialize(
        with_running_totals(entries, ["source", "ticket"], sent=col("size")), "queues"
    )
    sources = summarize(
        queues, ["source"], source_size="sum(size)", sent_before="min(sent - size)"
    )
    weights = summarize(
        weights.where("weight > 0"), ["source"], weight="CAST(sum(weight) AS DOUBLE)"
    )
    sources = materialize(
        _join_on_source(sources, weights, "left").fillna({"weight": 0.0}), "sources"
    )

    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = _solve_words_per_weight(sources, budget, max_epochs)
    sources = sources.withColumn(
        "target",
        least(words_per_weight * col("weight"), max_epochs * col("source_size")),
    )

    schedule = (
        _join_on_source(queues, sources.where("target > 0"), "inner")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "finish", expr("(epoch * source_size + sent - sent_before) / target")
        )
        .select("source", "epoch", "ticket", "size", "finish")
    )
    schedule = with_running_totals(
        schedule,
        ["finish", "source", "epoch", "ticket"],
        served=col("size"),
        rank=lit(1),
    )
    schedule = schedule.where(col("served") <= budget).selectExpr(
        "source", "ticket", "epoch", "rank - 1 AS mix_position"
    )
    cutoffs = summarize(schedule, ["source"], last_turn="max(struct(epoch, ticket))")
    return MixPlan(
        sizes,
        materialize(
            _join_on_source(sources, cutoffs, "left").drop("sent_before"), "plan"
        ),
        schedule,
        seed,
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign a ``weight`` to each distinct ``source`` round-robin, in code point order with nulls last."""
    ranked_df = with_running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], rank=lit(1)
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked_df.select(
        "source", weights[(col("rank") - 1) % len(weight_cycle)].alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources cover the shortfall of capped ones."""
    words_per_weight = 0.0
    while True:
        capacity = max_epochs * col("source_size")
        is_capped = col("weight") * words_per_weight >= capacity
        capped_words, uncapped_weight = (
            sources.where("weight > 0")
            .agg(
                F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if (
            uncapped_weight is None
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within a source."""
    return xxhash64(lit(seed), "doc_id", "text")


def _repeat_count(sampling_key: Column, cutoff: Column) -> Column:
    return zeroifnull(cutoff["epoch"] + (sampling_key <= cutoff["ticket"]).cast("int"))


def _join_on_source(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    right_df = right_df.withColumnRenamed("source", "_source")
    return left_df.join(right_df, expr("source <=> _source"), how).drop("_source")
