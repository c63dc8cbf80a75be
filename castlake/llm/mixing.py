"""Mix the sources of a corpus to target weights, using only DataFrame functions.

1. *Pack.* Concatenate each source's documents and split them into fixed-length blocks.
2. *Sample.* Draw a source for every slot of every output shard, without replacement, from a pool
   with one entry per block to be sampled. A shard's source counts are thus multinomial,
   conditional on the totals.
3. *Permute.* Number each source's draws across shards and map them to a pseudorandom permutation of
   its block indices, reshuffled every epoch. No block repeats until all have been used.
4. *Join.* Join the slots to their blocks on source and block index.

All randomness is hash-based, so reruns and task retries are deterministic. Running totals use
:class:`SlicedWindow`, so neither a skewed source nor a large number of sources lands on one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.llm.batches import text_column
from castlake.llm.steps import explode_range_distributed
from castlake.llm.words import VERBATIM
from castlake.operators.ordering import SlicedWindow, row_number, running_sum
from castlake.session import shuffle_partitions
from castlake.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_SHUFFLE_ROUNDS = 48
# Duplicate rows land in the same window slice. Up to this many can be packed individually.
_MAX_COPIES = 5_000


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(sources.source.eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default)))

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Return a weighting that cycles ``weights`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = SlicedWindow(flagged, [], ["unnamed", "source"]).apply(
            flagged, rank=row_number()
        )
        weight_index = (F.col("rank") - 1) % len(weights)
        return ranked.select(
            *sources.columns, F.lit(list(weights))[weight_index].alias("weight")
        )

    return add_weights


def permute(index: Column, count: Column, *key: Column) -> Column:
    """Return the position of ``index`` in a permutation of ``range(count)`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which works for any count.
    """

    def swap_or_not(position: Column, seed: Column) -> Column:
        partner = F.pmod(F.pmod(seed, count) - position, count)
        return F.when(
            F.xxhash64(seed, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    seeds = F.transform(rounds, lambda round_num: F.xxhash64(*key, round_num))
    return F.aggregate(seeds, index.cast("bigint"), swap_or_not)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a dataset mix.

    Attributes:
        weights: Assigns each source its weight. Null and negative weights are treated as zero.
        volume: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Caps a source's target at this multiple of its size. The excess is redistributed
            to other sources by weight. If all are capped, the mix is smaller than requested.
        block_words: Words per block. Only a source's last block and last draw can be shorter.
        shard_blocks: Number of block slots per output shard.
    """

    weights: Weighting
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


class DatasetMix:
    """A weighted mix of ``docs`` (``doc_id``, ``text``, ``source``); other columns are not read.

    Words are split on ASCII whitespace. Each source contributes its target, rounded to whole words.
    Null and empty texts have size 0, and long texts span multiple blocks. Null is a valid source,
    ids may be null, and duplicate rows count as separate documents.

    Attributes:
        sources: ``source``, ``source_size``, ``weight`` and ``target``, with sizes in words.
        draws: For each ``shard`` and ``slot``, the ``source``, ``epoch``, ``block`` and ``length``.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._recipe = config
        text = text_column()
        sort_key = F.xxhash64(F.lit(config.seed), "doc_id", text).alias("lot")
        size = VERBATIM.count(text).alias("size")
        self._docs = docs.select("doc_id", text_column("source"), sort_key, size, text)
        self._sizes = materialize(self._docs.drop("text"))
        self._order = SlicedWindow(self._sizes, ["source"], ["lot", "size"])
        agg_exprs = F.sum(_size_with_duplicates()).alias("source_size"), F.max(
            "copies"
        ).alias("copies")
        totals = materialize(
            _count_duplicates(self._sizes).groupBy("source").agg(*agg_exprs)
        )
        self._crowded = not totals.filter(totals.copies > _MAX_COPIES).isEmpty()
        self.sources = materialize(
            _with_targets(config.weights(totals.drop("copies")), config)
        )
        self.draws = materialize(_build_draws(self.sources, config))

    def usage(self) -> DataFrame:
        """Return each document's ``size``, sampled word count (``taken``) and source statistics."""
        packed = materialize(self._pack(self._sizes))
        sampled = _null_safe_join(self._segments(packed), self.draws, ["block"])
        sampled_words = F.greatest(F.least("end", "length") - F.col("start"), F.lit(0))
        totals = sampled.groupBy("source", "offset", "size").agg(
            F.sum(sampled_words).alias("taken")
        )
        doc_usage = _null_safe_join(
            _null_safe_join(packed, totals, ["offset", "size"], "left"),
            self.sources,
            [],
        )
        stat_cols = "source_size", "target", F.zeroifnull("taken").alias("taken")
        return doc_usage.select("doc_id", "size", *stat_cols, "source")

    def blocks(self) -> DataFrame:
        """Return each draw with its ``text`` (words joined by single spaces) and ``doc_ids``."""
        tokenized = self._pack(self._docs).withColumn(
            "words", VERBATIM.split(F.col("text"))
        )
        start_in_doc = (
            F.col("block") * self._recipe.block_words + F.col("start") - F.col("offset")
        )
        n_words = F.col("end") - F.col("start")
        segment_text = F.array_join(
            F.slice("words", start_in_doc.cast("int") + 1, n_words.cast("int")), " "
        )
        parts = F.sort_array(F.collect_list(F.struct("start", "doc_id", "text"))).alias(
            "parts"
        )
        blocks = (
            self._segments(tokenized)
            .withColumn("text", segment_text)
            .groupBy(_source_key(), "block")
        )
        draws = self.draws.select("*", _source_key())
        sampled = blocks.agg(parts).join(draws, ["source_key", "block"])
        block_text = F.array_join("parts.text", " ")
        length = F.col("length").cast("int")
        text = F.call_function("substring_index", block_text, F.lit(" "), length).alias(
            "text"
        )
        doc_ids = F.filter("parts", lambda part: part.start < length).doc_id.alias(
            "doc_ids"
        )
        return sampled.select(*self.draws.columns, doc_ids, text)

    def _pack(self, docs: DataFrame) -> DataFrame:
        """Add each document's word ``offset`` within its source.

        Duplicate rows cannot be split across window slices, so under heavy duplication they are
        collapsed into one row for the running sum and expanded afterwards.
        """
        if self._crowded:
            sizes_with_copies = self._sizes.withColumn("copies", F.lit(1))
            collapsed = self._order.apply(
                _count_duplicates(docs),
                sizes_with_copies,
                end=running_sum(_size_with_duplicates()),
            )
            packed = explode_range_distributed(
                collapsed, "copy", F.lit(0), F.col("copies"), "lot"
            )
            end = F.col("end") - F.col("copy") * F.col("size")
        else:
            packed = self._order.apply(
                docs, self._sizes, end=running_sum(F.col("size"))
            )
            end = F.col("end")
        return packed.select(*docs.columns, (end - F.col("size")).alias("offset"))

    def _segments(self, packed: DataFrame) -> DataFrame:
        """Split documents into one row per ``block``, with block-relative ``start`` and ``end``."""
        block_words = self._recipe.block_words
        offset = F.col("offset")
        end = offset + F.col("size")
        blocks = F.when(
            end > offset,
            F.sequence(_int_div(offset, block_words), _int_div(end - 1, block_words)),
        )
        block_start = F.col("block") * block_words
        return packed.withColumn("block", F.explode(blocks)).withColumns(
            {
                "start": F.greatest(offset - block_start, F.lit(0)),
                "end": F.least(end - block_start, F.lit(block_words)),
            }
        )


def _count_duplicates(docs: DataFrame) -> DataFrame:
    return docs.groupBy(docs.columns).agg(F.count("*").alias("copies"))


def _size_with_duplicates() -> Column:
    return F.col("size") * F.col("copies")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget to sources by weight, subject to each source's cap.

    Each iteration redistributes the budget left over by capped sources, which raises the words per
    unit of weight. This is Newton's method, so it converges in a few iterations.
    """
    clamped_weight = F.greatest(F.col("weight").cast("decimal(28, 12)"), F.lit(0))
    sources = materialize(sources.withColumn("weight", clamped_weight))
    cap = config.max_epochs * F.col("source_size")
    weight = F.col("weight").cast("double")
    scale, next_scale = -1.0, 0.0
    while next_scale is not None and next_scale > scale:
        scale = next_scale
        is_capped = cap <= weight * next_scale
        remaining_words = F.sum("source_size") * float(config.volume) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight"))).cast("double")
        next_scale = sources.agg(
            F.try_divide(remaining_words, uncapped_weight)
        ).first()[0]
    target = F.least(cap.cast("double"), weight * scale).alias("target")
    return sources.select("source", "source_size", weight, target)


def _build_draws(sources: DataFrame, config: MixConfig) -> DataFrame:
    block_words = config.block_words
    source_size = F.col("source_size")
    target_words = F.round("target").cast("bigint")
    blocks_per_epoch = _int_div(source_size + block_words - 1, block_words)
    quota = _int_div(target_words, source_size) * blocks_per_epoch + _int_div(
        target_words % source_size + block_words - 1, block_words
    )
    counts = _count_shard_slots(
        sources.filter(target_words > 0).select("source", quota.alias("quota")), config
    )

    cumulative = SlicedWindow(counts, ["source"], ["shard"]).apply(
        counts, end=running_sum(counts.n)
    )
    draw_index = F.explode(
        F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)
    ).alias("draw")
    # Repartition explicitly: each row explodes into many draws, which AQE cannot infer from size.
    n_partitions = shuffle_partitions(sources.sparkSession)
    draws = (
        _null_safe_join(cumulative, sources, [])
        .repartition(n_partitions, "shard")
        .select("*", draw_index)
    )
    seed = F.lit(config.seed)
    epoch = _int_div(draws.draw, blocks_per_epoch)
    position = draws.draw % blocks_per_epoch
    # A source's trailing partial block stays last in each epoch, so all earlier draws are full.
    n_full_blocks = _int_div(source_size, block_words)
    block = F.when(
        position < n_full_blocks,
        permute(position, n_full_blocks, seed, F.col("source"), epoch),
    ).otherwise(position)
    remaining_words = (
        F.least(source_size, target_words - epoch * source_size)
        - position * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "source", "draw"), "source"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source",
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(remaining_words, F.lit(block_words)).alias("length"),
    )


def _count_shard_slots(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of slots ``n`` assigned to each ``source`` in each ``shard``."""
    n_sources, n_slots = quotas.agg(F.count("*"), F.sum("quota")).first()
    cumulative = SlicedWindow(quotas, [], ["source"], n_sources).apply(
        quotas, end=running_sum(quotas.quota)
    )
    slot = permute(F.col("ticket"), F.lit(n_slots or 1), F.lit(config.seed))
    return materialize(
        explode_range_distributed(
            cumulative, "ticket", F.col("end") - F.col("quota"), F.col("end")
        )
        .groupBy("source", _int_div(slot, config.shard_blocks).alias("shard"))
        .agg(F.count("*").alias("n"))
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _source_key() -> Column:
    """Return a non-null join key for the nullable ``source`` column."""
    return F.concat_ws("=", F.lit(""), "source").alias("source_key")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys``, treating null sources as equal."""
    left, right = (df.select("*", _source_key()) for df in (left, right))
    return left.join(right.drop("source"), ["source_key", *keys], how).drop(
        "source_key"
    )
