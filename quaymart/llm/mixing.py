"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quaymart.llm.corpus import store
from quaymart.llm.words import word_count
from quaymart.operators.blocks import with_running_totals
from quaymart.operators.frames import create_local_df
from quaymart.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMix:
    """Sampling plan that sets how many copies of each document in `docs` go into a training mix.

    Sizes are word counts, with 0 for null text. A total budget of `volume` times the corpus size is allocated to the
    sources in proportion to `weights`. This is either a mapping, where missing sources get weight 0, or a sequence
    cycled over the sources in code point order. Null counts as a separate source and sorts last. Each source's target
    is capped at `max_repeats` times its size, and the excess is redistributed to the other sources by weight.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus one if a
    seeded hash of its id and text falls below the fractional part of the rate. A few long documents can push a small
    source far from its target, so each source tries `n_draws` seeds and uses the one whose total is closest. Rows with
    a null id are included, and duplicate rows get the same number of copies. Results are independent of partitioning.

    `sources` has one row per source with its `source_size`, `weight`, `target` and `rate`.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        volume: float = 1.0,
        max_repeats: float = 4.0,
        seed: int = 0,
        n_draws: int = 8,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(weight_values) < 0
            or volume < 0
            or max_repeats <= 0
            or n_draws < 1
        ):
            raise ValueError(
                "give weights and a volume of 0 or more, and max_repeats and draws above 0"
            )
        self._docs, self._seed = docs, seed
        sizes = docs.select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            _sampling_hash().alias("lot"),
        )
        self._sizes = store(sizes, "document-sizes")
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        weighted_sources = store(_with_weights(source_sizes, weights), "source-sizes")
        self.sources = _with_targets(weighted_sources, volume, max_repeats)
        self._drawn = store(self._with_nearest_draw(n_draws), "source-rates")

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per document.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (sampled word count), `source` and `copies`.
        """
        with_copies = lookup_join(
            self._sizes, self._drawn, "source", null_safe=True
        ).withColumn("copies", self._copies())
        sampled_size = (col("copies") * col("size")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the resampled corpus, with one unchanged input row per sampled copy."""
        packed = self._docs.select(
            "source", _sampling_hash().alias("lot"), struct("*").alias("document")
        )
        with_rates = lookup_join(
            packed,
            self._drawn.select("source", "rate", "draw"),
            "source",
            null_safe=True,
        )
        return with_rates.select(
            "document", explode(array_repeat(lit(0), self._copies()))
        ).select("document.*")

    def _copies(self) -> Column:
        uniform_hash = shiftrightunsigned(
            xxhash64("lot", lit(self._seed), "draw"), 11
        ) / float(1 << 53)
        return (floor("rate") + (uniform_hash < col("rate") % 1).cast("int")).cast(
            "int"
        )

    def _with_nearest_draw(self, n_draws: int) -> DataFrame:
        with_rates = lookup_join(self._sizes, self.sources, "source", null_safe=True)
        draws = with_rates.withColumn("draw", explode(sequence(lit(1), lit(n_draws))))
        totals = draws.groupBy(*self.sources.columns, "draw").agg(
            F.sum(self._copies() * col("size")).alias("taken")
        )
        sort_key = struct(F.abs(col("taken") - col("target")), "draw")
        return totals.groupBy(self.sources.columns).agg(
            min_by("draw", sort_key).alias("draw")
        )


def _sampling_hash() -> Column:
    return xxhash64("doc_id", "text")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = create_local_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        return lookup_join(
            sources, weight_lookup, "source", "left", null_safe=True
        ).fillna({"weight": 0.0})
    ranked = with_running_totals(sources, [asc_nulls_last("source")], "source_size")
    weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Add each source's `target` word count and sampling `rate` using water-filling.

    The words per unit of weight are increased until the uncapped sources cover the shortfall of the capped ones.
    """
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * max_repeats
        # Decimal sums are order-independent, which keeps the rates deterministic across runs.
        uncapped_sum = F.sum(when(~is_capped, weight.cast("decimal(38,18)")))
        total, capped_size, uncapped_weight = sources.agg(
            F.sum(size), F.sum(when(is_capped, size)), uncapped_sum
        ).first()
        updated = (
            (volume * total - max_repeats * (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if updated <= words_per_weight:
            break
        words_per_weight = updated
    target = least(weight * words_per_weight, size * float(max_repeats))
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    )
