"""An exact Jaccard similarity self-join that finds near-duplicates of earlier sets.

With words sorted by ascending frequency, two similar sets must share a word in their prefixes
(the prefix filter), must be of similar size (the length filter), and must have enough words left
after the shared one (the positional filter); see Xiao et al., 2008. A short bitmap signature prunes
most false positives within the same join (Sandes et al., 2017). None of the filters produce false
negatives, and the remaining candidate pairs are verified against the full sets.

Only built-in expressions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from flightlens.llm.frames import checkpoint_and_free_shuffles
from flightlens.operators.joins import measure
from flightlens.session import overridden, get_partition_count

# Larger sets need wider signatures. Maps each width, in 64-bit words, to its range of set sizes.
_SIZES_BY_WIDTH = {1: range(1, 96), 2: range(96, 224), 4: range(224, 2**30)}
_SIGNATURE_COLUMNS = [f"bits{i}" for i in range(max(_SIZES_BY_WIDTH))]
# The join runs in passes by set size to limit how much shuffle data is on disk at a time.
# Each pass is a (signature width, size band boundaries) pair.
_JOIN_PASSES = ((1, (1, 6, 12, 24, 48, 96)), (4, (96, 224, 2**30)))
_INITIAL_CLUSTER_SIZE = 32
_CLUSTER_SIZE_GROWTH = 16
# The bucket count is bounded, so all buckets can fit in Spark's fast first-level hash map.
_COUNT_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


def _ceil_fraction(ratio: Fraction, size: Column) -> Column:
    """Compute ``ceil(ratio * size)`` in integer arithmetic to avoid rounding errors."""
    scaled = size.cast("long") * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator)).cast("int")


def _select_by_width(size: Column, exprs_by_width: dict[int, Column]) -> Column:
    """Select the expression for the signature width of ``size``, defaulting to the widest."""
    *narrower, (_, result) = exprs_by_width.items()
    for width, expr in reversed(narrower):
        result = when(size < _SIZES_BY_WIDTH[width].stop, expr).otherwise(result)
    return result


def _fold_signature(parts: list[Column], width: int) -> list[Column]:
    """XOR-fold a signature down to ``width`` 64-bit parts."""
    return [reduce(lambda a, b: a.bitwiseXOR(b), parts[i::width]) for i in range(width)]


def _build_signature(keys: Column) -> Column:
    """Build a bitmap signature as an array of 64-bit parts, with each key flipping one bit."""

    def flip_bit(bits: Column, key: Column) -> Column:
        # shiftleft uses only the low six bits of the key; the next bits select the part.
        return bits.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), key))

    def build_part(index: int, width: int) -> Column:
        part_keys = F.filter(
            keys, lambda key: key.bitwiseAND(64 * (width - 1)) == 64 * index
        )
        return aggregate(
            part_keys if width > 1 else keys, lit(0).cast("long"), flip_bit
        )

    signatures_by_width = {
        w: array(*(build_part(index, w) for index in range(w))) for w in _SIZES_BY_WIDTH
    }
    return _select_by_width(F.size(keys), signatures_by_width)


def _word_bucket(word: Column, bucket_bits: int) -> Column:
    return shiftrightunsigned(word, 64 - bucket_bits).cast("int")


def _rank_buckets_by_frequency(occurrences: DataFrame, bucket_bits: int) -> DataFrame:
    """Return one row with an array of each bucket's frequency rank, in an int's high bits."""
    spark = occurrences.sparkSession
    n_buckets = 1 << bucket_bits
    bucket_counts = (
        occurrences.select(_word_bucket(col("word"), bucket_bits).alias("bucket"))
        .groupBy("bucket")
        .count()
        .join(spark.range(n_buckets).selectExpr("int(id) AS bucket"), "bucket", "right")
    )
    capped_count = least(zeroifnull("count"), lit(2**62 // n_buckets))
    by_count = sort_array(collect_list(capped_count * n_buckets + col("bucket")))
    by_bucket = sort_array(
        transform(by_count, lambda x, rank: x % n_buckets * n_buckets + rank)
    )
    ranks = transform(
        by_bucket, lambda x: (x % n_buckets * (2**32 // n_buckets) - 2**31).cast("int")
    )
    with overridden(spark, _COUNT_AGG_CONF):
        return checkpoint_and_free_shuffles(bucket_counts.agg(ranks.alias("table")))


def summarize_sets(
    sets: DataFrame, occurrences: DataFrame, threshold: Fraction, bucket_bits: int
) -> DataFrame:
    """Replace ``words`` (distinct 64-bit hashes) with the set's ``size``, ``prefix`` and signature.

    Each set also gets a unique ``id`` and a cluster key, ``crowd``, that near-duplicates tend to
    share. Word frequencies are counted over ``occurrences`` (one row per ``word`` occurrence) in
    ``2 ** bucket_bits`` buckets, and each word is mapped to a 32-bit key that sorts rarest first.
    Bucket and key collisions add candidate pairs but never cause a missed match.
    """

    def to_frequency_key(word: Column) -> Column:
        low_bits = word.bitwiseAND(2 ** (32 - bucket_bits) - 1).cast("int")
        # Spark sorts an array much faster when its elements are non-nullable.
        return coalesce(
            col("levels")[_word_bucket(word, bucket_bits)].bitwiseOR(low_bits), lit(0)
        )

    sets = sets.withColumn("id", monotonically_increasing_id())
    passthrough_cols = sets.drop("words").columns
    size = F.size("keys")
    prefix = F.slice("keys", 1, size - _ceil_fraction(threshold, size) + 1)
    # Spark disallows subqueries in lambdas, so use a column. It is referenced once and cannot be
    # pushed below the id projection, so it is inlined into the lambda, not copied into every row.
    return (
        sets.withColumn(
            "levels", _rank_buckets_by_frequency(occurrences, bucket_bits).scalar()
        )
        .select(
            *passthrough_cols,
            sort_array(transform("words", to_frequency_key)).alias("keys"),
        )
        .select(
            *passthrough_cols,
            size.alias("size"),
            transform(prefix, lambda key: F.hash(key)).alias("prefix"),
            _build_signature(col("keys")).alias("signature"),
        )
        .withColumns(
            {
                name: zeroifnull(get("signature", i))
                for i, name in enumerate(_SIGNATURE_COLUMNS)
            }
        )
        .withColumn("crowd", xxhash64(F.slice(sort_array("prefix"), 1, 2)))
        .drop("signature")
    )


def _build_prefix_index(
    summaries: DataFrame, min_overlap: Column, width: int, band: Column
) -> DataFrame:
    """Explode each set's prefix, sized so that any ``min_overlap`` words include a prefix word.

    The join key is the word XORed with ``band``, so entries join only within the same band.
    """
    signature_cols = dict(
        zip(
            _SIGNATURE_COLUMNS,
            _fold_signature([col(name) for name in _SIGNATURE_COLUMNS], width),
        )
    )
    prefix = F.slice("prefix", 1, col("size") - min_overlap + 1)
    join_key = col("word").bitwiseXOR(band).alias("word")
    previous_word = get("prefix", col("at") - 1).alias("previous")
    return (
        summaries.withColumns({**signature_cols, "prefix": prefix})
        .select("*", posexplode_outer("prefix").alias("at", "word"))
        .select(join_key, previous_word, "id", "size", "at", *signature_cols)
    )


def _join_candidates(
    left: DataFrame, right: DataFrame, threshold: Fraction, pair_condition: Column
) -> DataFrame:
    """Join two prefix indexes into id pairs (a, b) that pass all filters and ``pair_condition``."""
    a, b = ({name: col(f"{side}.{name}") for name in left.columns} for side in "ab")

    def meets_ratio(value: Column, ratio: Fraction, total: Column) -> Column:
        return (
            value.cast("long") * ratio.denominator
            >= total.cast("long") * ratio.numerator
        )

    total_size = a["size"] + b["size"]
    min_size = least(a["size"], b["size"])
    overlap_ratio = threshold / (1 + threshold)
    signature_xor = [
        a[name].bitwiseXOR(b[name]) for name in a if name.startswith("bits")
    ]
    widths = [width for width in _SIZES_BY_WIDTH if width <= len(signature_xor)]
    hamming_distances = {
        width: sum(map(bit_count, _fold_signature(signature_xor, width)))
        for width in widths
    }
    join_conditions = [
        a["word"] == b["word"],
        meets_ratio(
            total_size - _select_by_width(min_size, hamming_distances),
            2 * overlap_ratio,
            total_size,
        ),
        meets_ratio(min_size, threshold, greatest(a["size"], b["size"])),
        meets_ratio(
            least(a["size"] - a["at"], b["size"] - b["at"]), overlap_ratio, total_size
        ),
        pair_condition,
    ]
    if "previous" in a:
        # Skip pairs that also share the previous word, as they have already been joined on it.
        join_conditions.append(coalesce(a["previous"] != b["previous"], lit(True)))
    pairs = left.alias("a").join(right.alias("b"), join_conditions)
    return pairs.select(least(a["id"], b["id"]), greatest(a["id"], b["id"])).toDF(
        "a", "b"
    )


def _find_banded_candidates(
    summaries: DataFrame, threshold: Fraction, width: int, boundaries: Sequence[int]
) -> DataFrame:
    """Find candidate pairs whose smaller set falls in a size band defined by ``boundaries``.

    Each pair is joined in the band of its smaller set, which must share a larger fraction of its
    words and therefore needs a shorter prefix. The larger set is replicated to every band that
    could hold a match, with the prefix length required by the smallest possible match in that band.
    """
    size, band_start = col("size"), col("start")
    bands = array(*(struct(*map(lit, band)) for band in pairwise(boundaries)))

    def build_banded_index(min_match_size: Column) -> DataFrame:
        banded_df = (
            summaries.filter(
                (size >= boundaries[0]) & (min_match_size < boundaries[-1])
            )
            .select("*", inline(bands).alias("start", "stop"))
            .filter((size >= band_start) & (min_match_size < col("stop")))
        )
        min_overlap = _ceil_fraction(
            threshold / (1 + threshold), size + greatest(min_match_size, band_start)
        )
        return _build_prefix_index(banded_df, min_overlap, width, band_start).drop(
            "previous"
        )

    larger_index = build_banded_index(_ceil_fraction(threshold, size))
    smaller_index = build_banded_index(size).hint("merge")
    is_ordered = F.expr("b.size < a.size OR b.size = a.size AND b.id < a.id")
    return _join_candidates(larger_index, smaller_index, threshold, is_ordered)


def _find_candidates_within(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate pairs by self-joining ``summaries``."""
    pass_results = [
        checkpoint_and_free_shuffles(
            _find_banded_candidates(summaries, threshold, *join_pass)
        )
        for join_pass in _JOIN_PASSES
    ]
    return reduce(lambda a, b: a.union(b), pass_results).coalesce(
        get_partition_count(summaries.sparkSession)
    )


def _find_candidates_between(
    small_df: DataFrame, large_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidate pairs across both inputs, broadcasting the materialised ``small_df`` if it fits."""
    min_overlap = _ceil_fraction(threshold, col("size"))
    small_df, large_df = (
        _build_prefix_index(side, min_overlap, len(_SIGNATURE_COLUMNS), lit(0))
        for side in (small_df, large_df)
    )
    return _join_candidates(
        large_df, measure(small_df).join_side, threshold, F.expr("a.id != b.id")
    )


def _join_on_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    return df.join(measure(ids.select("id")).join_side, "id", how)


def _verify_candidates(
    pairs: DataFrame, load_sets: Callable[[DataFrame], DataFrame], threshold: Fraction
) -> DataFrame:
    """Return the ``id`` and ``place`` of the later set in each pair that meets ``threshold``."""
    pairs = checkpoint_and_free_shuffles(pairs.distinct())
    candidate_sets = checkpoint_and_free_shuffles(
        load_sets(pairs.select(explode(array("a", "b")).alias("id")))
    )
    for side in "ab":
        side_df = candidate_sets.select("id", struct("place", "id"), "words")
        side_df = side_df.toDF(side, f"origin_{side}", f"words_{side}")
        pairs = pairs.join(side_df.hint("merge"), side)
    total_size = F.size("words_a") + F.size("words_b")
    intersection_size = F.size(array_intersect("words_a", "words_b"))
    similar_pairs = pairs.filter(
        intersection_size >= _ceil_fraction(threshold / (1 + threshold), total_size)
    )
    duplicates_df = similar_pairs.select(
        greatest("origin_a", "origin_b").alias("later")
    )
    return checkpoint_and_free_shuffles(
        duplicates_df.select("later.id", "later.place").distinct()
    )


def _select_cluster_representatives(
    summaries: DataFrame, min_cluster_size: int
) -> DataFrame:
    """Select the earliest and the most duplicated set from each sufficiently large cluster.

    A cluster is a group of sets with the same ``crowd`` key, meaning they share two rare words.
    """
    return (
        summaries.groupBy("crowd")
        .agg(
            count("*").alias("members"),
            array(min_by("id", "place.rank"), max_by("id", "copies")).alias("ids"),
        )
        .filter(col("members") >= min_cluster_size)
        .select(explode(array_distinct("ids")).alias("id"), "crowd", "members")
    )


def find_near_duplicate_sets(
    summaries: DataFrame,
    add_words: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Return the ``id`` and ``place`` of each set at least ``threshold`` similar to an earlier one.

    ``summaries`` is the materialised output of :func:`summarize_sets`. Each row has a unique
    ``id``, a ``copies`` count and ``place``, a sort key struct whose first field is a numeric
    ``rank``. ``add_words`` adds the ``words`` column to ``(id, place)`` rows for verification.

    To avoid all-pairs comparison within large near-duplicate clusters, all sets are first compared
    with the cluster representatives, which matches most members. Two matched sets need no
    comparison, but each is still compared with every unmatched set, so no match is missed.
    """

    def load_sets(ids: DataFrame) -> DataFrame:
        return add_words(_join_on_ids(summaries, ids).select("id", "place"))

    matches = []
    unmatched_df = summaries
    pending_df = summaries
    min_cluster_size = _INITIAL_CLUSTER_SIZE
    while not (
        representatives := checkpoint_and_free_shuffles(
            _select_cluster_representatives(pending_df, min_cluster_size)
        )
    ).isEmpty():
        pairs = _find_candidates_between(
            checkpoint_and_free_shuffles(_join_on_ids(summaries, representatives)),
            unmatched_df,
            threshold,
        )
        matches.append(_verify_candidates(pairs, load_sets, threshold))
        unmatched_df = _join_on_ids(unmatched_df, matches[-1], "left_anti")
        processed_ids = matches[-1].select("id").union(representatives.select("id"))
        min_cluster_size *= _CLUSTER_SIZE_GROWTH
        large_clusters = measure(
            representatives.filter(col("members") >= min_cluster_size).select("crowd")
        )
        if not large_clusters.rows:
            break
        pending_df = pending_df.join(large_clusters.join_side, "crowd", "left_semi")
        pending_df = _join_on_ids(pending_df, processed_ids, "left_anti")
    pairs = _find_candidates_within(unmatched_df, threshold)
    for matched_ids in matches:
        matched_df = checkpoint_and_free_shuffles(_join_on_ids(summaries, matched_ids))
        pairs = pairs.union(
            _find_candidates_between(matched_df, unmatched_df, threshold)
        )
    return reduce(
        lambda a, b: a.union(b),
        matches,
        _verify_candidates(pairs, load_sets, threshold),
    )
