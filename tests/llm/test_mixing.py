import random
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from castlake.execution import create_small_df
from castlake.llm import mixing, steps
from castlake.llm.mixing import (
    DatasetMix,
    MixConfig,
    named_weights,
    permute,
    cyclic_weights,
)
from tests.llm import corpus
from tests.support import get_executed_plan, collect_sorted_rows

RECIPE = MixConfig(cyclic_weights(5, 2, 1), block_words=16, shard_blocks=20)


def make_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string, source string")


def skewed_rows():
    """Generate rows with one hot source and some tiny ones. Each word encodes its doc ID and position."""
    rng = random.Random(8)
    sources = ["hot"] * 300 + ["B", "é", "😀", "\uffff", None] * 12 + ["A", "tiny"]
    sizes = [20_000, *(rng.randrange(90) for _ in sources[1:])]
    rows = [
        (doc_id, "\n ".join(f"{doc_id}:{position}" for position in range(size)), source)
        for doc_id, (size, source) in enumerate(zip(sizes, sources))
    ]
    return [*rows, (-1, None, "blank"), (-2, " ", "blank"), (None, "None:0", "hot")]


def targets_by_redistribution(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = {
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                **capped_targets,
                **{
                    source: scale * weight
                    for source, weight in uncapped_weights.items()
                },
            }
        capped_targets.update({source: 3 * sizes[source] for source in over_cap})


@pytest.fixture(scope="module")
def mix(spark):
    return DatasetMix(
        corpus.with_conflicting_columns(
            make_documents_df(spark, skewed_rows()), "lot", "offset"
        ),
        RECIPE,
    )


@pytest.fixture(scope="module")
def blocks(mix):
    return mix.blocks().orderBy("shard", "slot").collect()


def test_source_usage_matches_capped_targets_and_block_contents(mix, blocks):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in skewed_rows():
        sizes[source] += len(corpus.verbatim_words(text))
    targets = targets_by_redistribution(sizes)
    words_per_doc = Counter(
        word.split(":")[0] for block in blocks for word in block.text.split(" ")
    )
    usage = mix.usage().collect()
    assert len(usage) == len(skewed_rows())
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == words_per_doc[str(row.doc_id)] <= 3 * row["size"]
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_are_fully_packed_and_unique_per_epoch(blocks):
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    blocks_by_source = defaultdict(list)
    for row in blocks:
        words = row.text.split(" ")
        assert len(words) == row.length
        assert list(dict.fromkeys(w.split(":")[0] for w in words)) == list(
            map(str, row.doc_ids)
        )
        blocks_by_source[row.source].append(row)
    for rows in blocks_by_source.values():
        assert len({(row.epoch, row.block) for row in rows}) == len(rows)
        assert (
            max(
                Counter(row.epoch for row in rows if row.length != 16).values(),
                default=0,
            )
            <= 1
        )
        epochs = [epoch for _, epoch in sorted((row.shard, row.epoch) for row in rows)]
        assert epochs == sorted(epochs)


def test_source_counts_per_shard_have_multinomial_variance(blocks):
    hot_counts = Counter(row.shard for row in blocks if row.source == "hot")
    hot_fraction = hot_counts.total() / len(blocks)
    counts = [hot_counts[shard] for shard in range(len(blocks) // 20)]
    assert pvariance(counts) == pytest.approx(
        20 * hot_fraction * (1 - hot_fraction), rel=0.4
    )


def test_blocks_are_deterministic_across_partitioning_and_slice_sizes(
    spark, blocks, tiny_slices
):
    rerun_df = DatasetMix(
        make_documents_df(spark, skewed_rows()[::-1]).repartition(3), RECIPE
    ).blocks()
    assert not any(
        operator in get_executed_plan(rerun_df)
        for operator in ("Python", "Pandas", "InArrow")
    )
    assert sorted(rerun_df.collect()) == blocks


def test_counts_duplicate_rows_and_skips_unweighted_sources(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (2, "d e", "unweighted")]
    mix = DatasetMix(
        make_documents_df(spark, rows),
        MixConfig(named_weights({None: 0.5}), volume=9, max_epochs=2),
    )
    expected = [(1, 12.0, 6), (1, 12.0, 6), (2, 0.0, 0)]
    assert collect_sorted_rows(mix.usage(), "doc_id", "target", "taken") == expected
    assert collect_sorted_rows(mix.blocks(), "text") == [("a b c a b c",)] * 2


def test_duplicate_rows_pack_identically_with_and_without_skew_handling(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(mixing, "_MAX_COPIES", 10)
    monkeypatch.setattr(steps, "_STRETCH", 7)
    duplicates = [(None, "a b c d e", "hot"), (3, None, None)] * 50
    mix = DatasetMix(
        make_documents_df(
            spark, [*duplicates, *((key, f"{key} x", "hot") for key in range(60))]
        ),
        RECIPE,
    )
    assert mix._crowded
    packed_df = mix._pack(mix._docs)
    assert (
        packed_df.where("size = 5").select(F.spark_partition_id()).distinct().count()
        > 1
    )
    assert (
        sum(len(row.text.split()) for row in mix.blocks().collect()) == 50 * 5 + 60 * 2
    )
    monkeypatch.setattr(mix, "_crowded", False)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(mix._pack(mix._docs))


def test_handles_empty_input(spark):
    mix = DatasetMix(make_documents_df(spark, []), RECIPE)
    assert mix.usage().collect() == mix.blocks().collect() == []


def test_permute_is_bijective_for_any_size(spark):
    indices_df = spark.range(1, 70).select(
        "id", F.explode(F.expr("sequence(0, id - 1)")).alias("at")
    )
    permuted_df = indices_df.select(
        "id", permute(indices_df.at, indices_df.id, F.lit("key")).alias("to"), "at"
    )
    assert collect_sorted_rows(permuted_df, "id", "to") == collect_sorted_rows(
        indices_df
    )
    assert permuted_df.where("to = at").count() < 120
