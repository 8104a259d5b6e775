"""Mix sources to target weights with token-level precision, without truncating documents.

Each source's target is met by full passes over the source, plus a sample of its documents for the
remaining budget. Choosing the sample is a subset-sum problem over counts: documents of equal length
are interchangeable, and a source of `n` tokens has fewer than sqrt(2n) distinct lengths. A single
task can therefore solve even the largest source from its length histogram, and seeded sampling
then selects the documents of each length.

Documents of each length are sampled in sort key order, so the last selected key defines the sample.
Only these cutoffs are joined back to the texts, which are filtered within their partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.llm.frames import broadcast_if_small, quoted_col
from fibregrade.llm.subset_sum import fit_budget
from fibregrade.llm.text import word_count
from fibregrade.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Targets are computed on the driver and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 200_000

# Two 64-bit hashes that identify an item and order it within its sampling bucket.
_ITEM_KEYS = ["ticket", "version"]


def cycling_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_source_budgets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_passes: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing what a source cannot supply in `max_passes`."""
    if budget < 0 or max_passes < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the budget and weights must not be negative, nor max_passes below 1"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    # This order processes every source that hits its cap before any that does not.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = remaining_budget * active_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_passes * sizes[source]))
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def _build_sampling_plans(
    items: DataFrame, weights: Weights, budget: int | None, max_passes: int
) -> DataFrame:
    """Return each source's index, size, target, number of full passes and remaining budget."""
    sizes = dict(items.groupBy("source").agg(F.sum("length")).take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = weights(sources) if callable(weights) else weights
    total_budget = sum(sizes.values()) if budget is None else budget
    targets = allocate_source_budgets(sizes, source_weights, total_budget, max_passes)
    plans = [
        (name, i, size, float(targets[name]), *divmod(round(targets[name]), size or 1))
        for i, (name, size) in enumerate(sizes.items())
    ]
    schema = "name string, source_no int, source_size long, target double, passes long, rest long"
    return F.broadcast(items.sparkSession.createDataFrame(plans, schema))


def _compute_quotas(items: DataFrame, seed: int) -> DataFrame:
    """Return the item count and the final partial pass's quota for each source and length."""

    def fit_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("length", "descending")])
        lengths = histogram["length"].to_numpy()
        counts = histogram["count"].to_numpy()
        quotas = fit_budget(lengths, counts, histogram["rest"][0].as_py(), seed)
        return histogram.drop_columns("rest").append_column("quota", pa.array(quotas))

    histograms = (
        items.filter(F.col("length") > 0).groupBy("source_no", "rest", "length").count()
    )
    schema = "source_no int, length long, count long, quota long"
    return (
        histograms.groupBy("source_no")
        .applyInArrow(fit_quotas, schema)
        .filter(F.col("quota") > 0)
    )


def _join_sampling_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    return df.join(plans, F.col("source").eqNullSafe(F.col("name")))


def _sampling_bucket() -> Column:
    """Assign each item to one of sqrt(`count`) hash buckets."""
    return F.pmod("ticket", F.ceil(F.sqrt("count")))


def _with_sample_flag(items: DataFrame, seed: int) -> DataFrame:
    """Add `drawn`, which flags a seeded sample of exactly the quota for each source and length.

    One length may cover much of the corpus, so its n items are hashed into sqrt(n) buckets to avoid
    skew. One window computes bucket offsets and another ranks within each bucket, so no window
    partition holds all n items.
    """
    stratum_keys = ["source_no", "length"]
    bucket_keys = ["source_no", "length", "lot"]
    quotas = broadcast_if_small(_compute_quotas(items, seed))
    bucketed = items.join(quotas, stratum_keys, "left").withColumn(
        "lot", _sampling_bucket()
    )
    ineligible = bucketed.filter(F.isnull("quota"))
    eligible = bucketed.filter(F.isnotnull("quota"))

    running_total = F.sum("in_lot").over(
        Window.partitionBy(*stratum_keys).orderBy("lot")
    )
    bucket_sizes = eligible.groupBy(*bucket_keys).agg(F.count("*").alias("in_lot"))
    offsets = bucket_sizes.select(
        *bucket_keys, (running_total - F.col("in_lot")).alias("before")
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*_ITEM_KEYS)
    )
    flagged = (
        eligible.join(offsets, bucket_keys)
        .withColumn("drawn", rank <= F.col("quota"))
        .drop("before")
    )
    return flagged.unionByName(ineligible.withColumn("drawn", F.lit(False)))


class Mixer:
    """Samples documents into a weighted mixture of sources.

    `weights` maps sources to weights, or is a callable that builds this mapping from the sorted
    sources. Sources without a weight are excluded. `budget` is the total size of the mixture and
    defaults to the corpus size. No document is included more than `max_passes` times. `size` is the
    document length in tokens, such as `n_tokens` from `count_tokens`, and defaults to the word
    count.

    Null is treated as a regular source. A null or empty text, or a null or negative size, counts as
    size 0; such documents are included once per full pass. Rows with the same id, source, text and
    size all count and are sampled as a unit, so ids may be null or duplicated. The result is
    deterministic for the given rows and seed. Empty input gives empty output.
    """

    def __init__(
        self,
        weights: Weights,
        budget: int | None = None,
        max_passes: int = 3,
        seed: int = 0,
        size: Column | None = None,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
    ) -> None:
        self._weights, self._budget = weights, budget
        self._max_passes, self._seed = max_passes, seed
        self._source = quoted_col(source_column).cast("string")
        text = quoted_col(text_column)
        self._size = (
            word_count(text)
            if size is None
            else F.greatest(size.cast("long"), F.lit(0))
        )
        hash_inputs = [self._source.isNull(), self._source, text] + (
            [] if size is None else [size]
        )
        self._id = quoted_col(id_column)
        self._version = F.xxhash64(*hash_inputs)

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, its source's `source_size` and `target`,
        its `copies` in the mixture and their total tokens as `taken`. Other columns are ignored.
        """
        flagged = _with_sample_flag(
            _join_sampling_plans(*self._items_and_plans(docs)), self._seed
        )
        exploded = flagged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        copies = F.col("passes") + F.col("drawn").cast("long")
        columns = ("doc_id", "source", "size", "source_size", "target")
        return exploded.select(
            *columns, copies.alias("copies"), (copies * F.col("size")).alias("taken")
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row as many times as `plan` specifies, with all columns unchanged.

        Texts are shuffled only if the cutoffs or duplicate counts are too large to broadcast.
        """
        items, plans = self._items_and_plans(docs)
        sort_key = F.struct(_sampling_bucket().alias("lot"), *_ITEM_KEYS)
        sampled = _with_sample_flag(
            _join_sampling_plans(items, plans), self._seed
        ).filter("drawn")
        cutoffs = sampled.groupBy("source_no", "length", "count").agg(
            F.max(sort_key).alias("last_turn")
        )
        duplicate_counts = items.filter(F.col("rows") > 1).select(*_ITEM_KEYS, "rows")

        copies = F.col("passes") + F.when(sort_key <= F.col("last_turn"), 1).otherwise(
            0
        )
        return (
            _join_sampling_plans(self._with_tickets(self._measured(docs)), plans)
            .join(broadcast_if_small(duplicate_counts), _ITEM_KEYS, "left")
            .withColumn("length", F.col("size") * F.coalesce("rows", F.lit(1)))
            .join(broadcast_if_small(cutoffs), ["source_no", "length"], "left")
            .select("row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
            .select("row.*")
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        df = docs.select(
            self._id, self._version, self._source, self._size, F.struct("*")
        )
        return df.toDF("doc_id", "version", "source", "size", "row")

    def _with_tickets(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "ticket", F.xxhash64(F.lit(self._seed), "doc_id", "version")
        )

    def _items_and_plans(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the items (documents grouped with their duplicates) and per-source plans."""
        items = materialize(
            self._measured(docs)
            .groupBy("doc_id", "version", "source", "size")
            .agg(F.count("*").alias("rows"), F.sum("size").alias("length"))
        )
        plans = _build_sampling_plans(
            items, self._weights, self._budget, self._max_passes
        )
        return self._with_tickets(items), plans
