"""Generate candidate pairs across groups of linked sets, pruning pairs between dissimilar groups.

Two versions of a licence, each with thousands of near-duplicates, share prefix tokens but may have no matching pair.
Each large group is therefore summarized by a *core*: the tokens found in most of its members. The core is smaller
than twice the mean member size. A set's overlap with a member is at most its overlap with the core plus the member's
non-core tokens. This upper bound separates into one term for the set (`reach`) and one for the member (`need`).
Each set is compared with the core once, then joined only to the members where `need <= reach`.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.operators.joins import HotKeys, join_on_key, materialize_totals
from roadledger.sources.workspace import materialize

# Minimum number of group members sharing one token for a core to be worth computing. Does not affect the links found.
CROWD = 16

_LEVEL_KEY = ["token", "group", "need"]


def pairs_across_groups(
    postings: DataFrame, sets: DataFrame, hot_tokens: HotKeys, threshold: Fraction
) -> DataFrame:
    """Return pairs of postings `a`, `b` that share a `token` and belong to different groups.

    Pairs are pruned when a core shows that their similarity is below `threshold`.

    `postings` has a `token`, a `group` and a struct `b` containing its `node`. `sets` has each node's `size` and
    those of its `tokens` that may occur in another set. `hot_tokens` identifies the skewed join keys.
    """
    buckets = postings.groupBy("token", "group").count()
    largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
    shared_tokens = (
        buckets.groupBy("token")
        .agg(largest_group, F.count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    postings = materialize(
        join_on_key(
            postings,
            materialize(shared_tokens.drop("n_groups")),
            ["token"],
            left_hot=hot_tokens,
        )
    )

    group_stats = postings.groupBy("token", "group").count().groupBy("group")
    group_stats = group_stats.agg(
        F.max("count").alias("most"), F.sum("count").alias("n_rows")
    )
    large_groups, hot_groups = materialize_totals(
        group_stats.filter(F.col("most") >= CROWD), ["group"]
    )
    postings = postings.withColumn("node", F.col("b.node"))
    if large_groups.isEmpty():
        postings = _rank_groups(postings.withColumn("need", F.lit(None).cast("long")))
        return _join_candidate_pairs(postings, postings, hot_tokens)

    members = (
        join_on_key(postings, large_groups, ["group"], left_hot=hot_groups)
        .select("group", "node")
        .distinct()
    )
    members = materialize(members)
    cores = _compute_group_cores(members, sets, hot_groups)
    n_non_core = F.size(F.array_except("tokens", "core"))
    member_bounds = _join_group_cores(members, sets, cores, hot_groups).select(
        "node", (-_surplus(n_non_core, threshold)).alias("need")
    )
    postings = materialize(_rank_groups(postings.join(member_bounds, "node", "left")))

    core_postings = postings.filter(F.isnotnull("need"))
    levels, hot_levels = materialize_totals(
        core_postings.groupBy(*_LEVEL_KEY, "rank").agg(F.count("*").alias("n_rows")),
        _LEVEL_KEY,
    )
    # `need` values are small multiples of set sizes, so a (token, group) bucket has few of them regardless of its size.
    buckets = levels.groupBy("token", "group", "rank").agg(
        F.collect_list("need").alias("needs")
    )
    probes = join_on_key(
        _select_probe_side(postings), buckets, ["token"], left_hot=hot_tokens
    ).filter("own_rank < rank")
    probes = probes.withColumn("node", F.col("a.node"))
    reach = _surplus(F.size(F.array_intersect("tokens", "core")), threshold).alias(
        "reach"
    )
    probe_bounds = _join_group_cores(
        probes.select("group", "node").distinct(), sets, cores, hot_groups
    ).select("group", "node", reach)
    eligible_need = F.explode(
        F.filter("needs", lambda need: need <= F.col("reach"))
    ).alias("need")
    eligible_probes = materialize(
        probes.join(probe_bounds, ["group", "node"]).select(
            "token", "group", "a", eligible_need
        )
    )
    core_pairs = join_on_key(
        core_postings, eligible_probes, _LEVEL_KEY, left_hot=hot_levels
    ).select("a", "b")
    return core_pairs.union(
        _join_candidate_pairs(postings.filter(F.isnull("need")), postings, hot_tokens)
    )


def _rank_groups(postings: DataFrame) -> DataFrame:
    """Rank each token's groups. Lower ranks probe higher ones; the largest ranks highest, then those with a core."""
    is_largest = (F.col("group") == F.col("largest")).alias("is_largest")
    rank = F.struct(is_largest, F.isnotnull("need").alias("has_core"), "group").alias(
        "rank"
    )
    return postings.select("token", "b", "group", "need", rank)


def _select_probe_side(postings: DataFrame) -> DataFrame:
    return postings.filter("NOT rank.is_largest").selectExpr(
        "token", "b AS a", "rank AS own_rank"
    )


def _join_candidate_pairs(
    target_postings: DataFrame, postings: DataFrame, hot_tokens: HotKeys
) -> DataFrame:
    pairs = join_on_key(
        target_postings, _select_probe_side(postings), ["token"], left_hot=hot_tokens
    )
    return pairs.filter("own_rank < rank").select("a", "b")


def _compute_group_cores(
    members: DataFrame, sets: DataFrame, hot_groups: HotKeys
) -> DataFrame:
    """Return the `core` of each `group`: the tokens in more than half its members. Groups with none are omitted."""
    tokens = members.join(sets, "node").select(
        "group", F.explode("tokens").alias("token")
    )
    group_sizes = members.groupBy("group").agg(F.count("*").alias("n_members"))
    token_counts = join_on_key(
        tokens.groupBy("group", "token").count(),
        group_sizes,
        ["group"],
        left_hot=hot_groups,
    )
    majority_tokens = token_counts.filter(2 * F.col("count") > F.col("n_members"))
    return materialize(
        majority_tokens.groupBy("group").agg(F.collect_list("token").alias("core"))
    )


def _join_group_cores(
    nodes: DataFrame, sets: DataFrame, cores: DataFrame, hot_groups: HotKeys
) -> DataFrame:
    with_tokens = nodes.join(sets.select("node", "size", "tokens"), "node")
    return join_on_key(
        with_tokens, cores, ["group"], left_hot=hot_groups, salt_by=["node"]
    )


def _surplus(overlap: Column, threshold: Fraction) -> Column:
    """Return one set's term of the Jaccard bound: scaled `overlap` minus scaled `size`.

    A pair can only meet `threshold` if its two terms sum to at least 0.
    """
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        - F.col("size") * threshold.numerator
    )
