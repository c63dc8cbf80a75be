"""Exact similarity joins that prune candidate pairs with lossless filters before comparing."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.operators.grouping import count_per_key
from castlake.operators.joins import join_in_blocks, join_summary
from castlake.operators.ordering import SlicedWindow, row_number
from castlake.session import shuffle_partitions
from castlake.sources.scratch import materialize


def similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``memberships`` has two columns: the set key and an element. The result has ``set_a`` (the
    lower key), ``set_b``, ``shared`` and ``similarity``.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). With elements sorted by ascending frequency, two similar sets must share an
    element in their prefixes, which avoids generating candidates from very frequent elements. Sets
    are never collected into arrays, so a set of any size is distributed across tasks.
    """
    deduped = memberships.toDF("set", "element").dropna().distinct()
    sizes = count_per_key(deduped, ["set"], "size").filter(F.col("size") >= min_size)
    freqs = count_per_key(deduped, ["element"], "frequency")
    tokens = materialize(
        join_summary(join_summary(deduped, sizes, ["set"]), freqs, ["element"])
    )
    window = SlicedWindow(tokens, ["set"], ["frequency", "element"])
    ranked = window.apply(tokens, rank=row_number()).selectExpr(
        "*", "size - rank + 1 AS rest"
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    # ``rest`` at the first shared element is an upper bound on the overlap. In the best case, the
    # smaller set of a pair matches a set of equal size, and the larger matches a subset of itself.
    size, rest = F.col("size"), F.col("rest")
    prefixes = materialize(
        ranked.filter((F.col("frequency") > 1) & meets_threshold(rest, rest, size))
    )
    set_struct = F.struct("size", "set", "rest")
    index_prefixes = prefixes.filter(meets_threshold(rest, size, size))
    prefix_matches = join_in_blocks(
        index_prefixes.select("element", "frequency", set_struct.alias("a")),
        prefixes.select("element", "frequency", set_struct.alias("b")),
        key="element",
        size="frequency",
    )
    candidates = (
        prefix_matches.filter(F.col("a") < F.col("b"))
        .filter(
            meets_threshold(
                F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size")
            )
        )
        .selectExpr("a.set", "a.size", "b.set AS other", "b.size AS other_size")
        .distinct()
    )

    members = tokens.select("set", "element")
    intersections = candidates.join(members, "set").join(
        members.toDF("other", "element"), ["other", "element"]
    )
    overlap = F.col("shared")
    other_size = F.col("other_size")
    return (
        count_per_key(intersections, candidates.columns, "shared")
        .filter(meets_threshold(overlap, size, other_size))
        .select(
            F.least("set", "other").alias("set_a"),
            F.greatest("set", "other").alias("set_b"),
            "shared",
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )


def single_edit_pairs(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return all pairs of rows whose unique strings differ by one insertion or substitution.

    The rows are returned as structs ``a`` and ``b``, where ``a`` has the string that sorts first.
    ``df`` is scanned several times.

    Each string is hashed once per character, with that character deleted. A substitution yields
    the same hash at the same position, and a deletion yields the hash of another full string. The
    joins therefore match only true pairs, however many strings share a prefix, except for rare
    hash collisions, which a final string comparison filters out.
    """
    hashes = materialize(_deletion_hashes(df, key, text_col))
    deletions = hashes.filter(F.isnotnull("position")).withColumnRenamed(key, "left")
    full_hashes = hashes.filter(F.isnull("position")).select(
        "hash", F.col(key).alias("right")
    )
    substituted = deletions.join(
        deletions.withColumnRenamed("left", "right"), ["hash", "position"]
    )
    pairs = (
        substituted.filter(F.col("left") < F.col("right"))
        .unionByName(deletions.join(full_hashes, "hash"))
        .groupBy("left", "right")
        .agg(F.min("position").alias("position"))
    )

    records = df.select(key, F.struct(text_col, *df.drop(text_col).columns))
    first, second = F.col("first"), F.col("second")
    variants = [
        F.overlay(row[text_col], F.lit(""), "position", F.lit(1))
        for row in (first, second)
    ]
    return (
        pairs.join(records.toDF("left", "first"), "left")
        .join(records.toDF("right", "second"), "right")
        .filter(variants[0].isin(second[text_col], variants[1]))
        .select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    )


def _deletion_hashes(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Hash each string with the character at ``position`` deleted, or in full if that is null.

    A string's ``hash`` is the XOR of its (character, index) hashes. Deleting a character shifts
    the following ones left by one, so cumulative XORs give all the hashes in linear time.
    """
    char_hash, shifted_hash = (
        F.when(F.col("character") != "", F.xxhash64("character", index)).otherwise(0)
        for index in (F.col("place"), F.col("place") - 1)
    )
    window = Window.partitionBy(key).orderBy("place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deletion_hash = (
        F.bit_xor(char_hash.bitwiseXOR(shifted_hash))
        .over(running_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(full_window))
        .bitwiseXOR(char_hash)
    )
    # Append an empty sentinel; deleting it yields the hash of the full string.
    characters = F.array_append(F.array_remove(F.split(text_col, ""), ""), "")
    position = F.when(F.col("character") != "", F.col("place") + 1)
    return (
        df.repartition(shuffle_partitions(df.sparkSession), key)
        .select(key, F.posexplode(characters).alias("place", "character"))
        .select(deletion_hash.alias("hash"), position.alias("position"), key)
    )
