"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from roadledger.llm import group_pairs, jaccard
from roadledger.llm.jaccard import keep_first_per_cluster, cluster_near_duplicates
from roadledger.operators import joins
from tests.llm.building import DOCUMENT_SCHEMA, sort_rows, generate_text, table, words


def get_shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        }
        if tokens
        else set()
    )


def cluster_brute_force(
    rows: list[tuple], threshold_percent: int = 75, width: int = 5
) -> list[tuple]:
    sets, labels = [get_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    doc_ids = {
        cluster: [
            row[0]
            for row, label in zip(rows, labels)
            if label == cluster and row[0] is not None
        ]
        for cluster in labels
    }
    return sort_rows(
        (row[0], len(shingles), min(doc_ids[cluster], default=None))
        for row, shingles, cluster in zip(rows, sets, labels)
    )


def collect_components(clusters) -> list[tuple]:
    return sort_rows(clusters.select("doc_id", "n_shingles", "component_id").collect())


def apply_random_edits(
    rng: random.Random, base: list[str], num_edits: int
) -> list[str]:
    edited = list(base)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = words(rng, 1)[0]
    return edited


def test_clusters_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(1)
    base, passage, long_doc, boundary_doc = (
        words(rng, 120),
        generate_text(rng, 60),
        words(rng, 30_000),
        words(rng, 16),
    )
    texts = [
        None,
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
        "x\0",
        "x",
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            boundary_doc,
            boundary_doc[:13],
            boundary_doc[4:],
            long_doc,
            apply_random_edits(rng, long_doc, 200),
        )
    ]
    texts += [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 7))) for _ in range(60)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 30))}" for _ in range(40)]
    for _ in range(25):
        base = apply_random_edits(rng, base, 3)
        texts.append(" ".join(base))
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[20], texts[20]),
        (None, texts[30]),
        (None, "alone"),
        (ids[5], "other words"),
    ]
    assert collect_components(
        cluster_near_duplicates(table(spark, rows, DOCUMENT_SCHEMA), block_bytes=60_000)
    ) == cluster_brute_force(rows)


@pytest.mark.parametrize(("percent", "orders"), [(50, 4), (80, 1)])
def test_densely_overlapping_sets_match_brute_force(spark, percent, orders):
    rng = random.Random(percent)
    rows = [
        (
            n,
            " ".join(
                rng.sample(
                    "abcdefghijklmnopqrstuvwxyz"[: 1000 // percent + 4],
                    rng.randint(3, 8),
                )
            ),
        )
        for n in range(90)
    ]
    clusters = cluster_near_duplicates(
        table(spark, rows, DOCUMENT_SCHEMA),
        percent / 100,
        shingle_words=1,
        orders=orders,
    )
    assert collect_components(clusters) == cluster_brute_force(rows, percent, 1)


def test_large_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_links = jaccard._links
    base = words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, base, 1))) for n in range(400)]

    def spy_on_links(pairs, *args):
        candidate_counts.append(pairs.select("a.node", "b.node").distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    clusters = cluster_near_duplicates(table(spark, rows, DOCUMENT_SCHEMA))
    assert {row.component_id for row in clusters.collect()} == {0} and sum(
        candidate_counts
    ) < 10 * len(rows)


def generate_near_duplicate_clusters(size: int) -> list[tuple]:
    """Generate `size` near-duplicates of each of two synthetic texts with 73% Jaccard similarity.

    Additional texts contain both suffixes, so the tokens shared by the two clusters are their rarest.
    """
    rng = random.Random(4)
    prefix = generate_text(rng, 254)
    suffixes = [generate_text(rng, 46), generate_text(rng, 46)]
    near_duplicates = [
        f"{prefix} {suffix} copy{n}" for suffix in suffixes for n in range(size)
    ]
    return list(
        enumerate(
            [
                *near_duplicates,
                *(
                    " ".join([*suffixes, generate_text(rng, 60)])
                    for _ in range(2 * size)
                ),
            ]
        )
    )


@pytest.mark.parametrize("size", [100, 200])
def test_prunes_candidates_between_clusters_just_below_threshold(
    spark, monkeypatch, size
):
    def spy_on_pairs_across_groups(*args):
        with monkeypatch.context() as patch:
            patch.setattr(group_pairs, "CROWD", size + 1)
            counts["without cores"] = group_pairs.pairs_across_groups(*args).count()
        pairs = group_pairs.pairs_across_groups(*args)
        counts["with cores"] = pairs.count()
        return pairs

    counts = {}
    monkeypatch.setattr(jaccard, "pairs_across_groups", spy_on_pairs_across_groups)
    clusters = cluster_near_duplicates(
        table(spark, generate_near_duplicate_clusters(size), DOCUMENT_SCHEMA)
    )
    expected = {n: n // size * size if n < 2 * size else n for n in range(4 * size)}
    assert dict(clusters.select("doc_id", "component_id").collect()) == expected
    assert counts["without cores"] >= size**2 and counts["with cores"] == 0


def test_finds_single_edge_between_large_groups_via_non_core_tokens(
    spark, as_on_a_cluster, monkeypatch
):
    def make_tokens(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)]

    shared = make_tokens("s", 40)
    bridge = make_tokens("x", 6)
    group_tokens = {group: make_tokens(group, 7) for group in "ab"}
    texts = [
        [*shared, *group_tokens[group], f"{group}-{n}"]
        for group in "ab"
        for n in range(30)
    ]
    texts += [[*shared, *group_tokens[group], *bridge] for group in "ab"]
    # Unrelated texts make the bridge tokens too frequent to appear in a prefix, so no hub comparison finds the edge.
    texts += [[*bridge, *make_tokens(f"other{n}-", 9)] for n in range(80)]
    rows = list(enumerate(map(" ".join, texts)))
    expected = cluster_brute_force(rows, width=1)
    assert {component for doc_id, _, component in expected if doc_id < 62} == {0}
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    assert (
        collect_components(
            cluster_near_duplicates(
                table(spark, rows, DOCUMENT_SCHEMA), shingle_words=1
            )
        )
        == expected
    )


def test_core_pruning_has_no_false_negatives(spark, monkeypatch):
    rng, sets = random.Random(5), {}
    for group, size in enumerate([1, 1, 2, 5, 9, 20, 20, 30]):
        base = set(rng.sample(range(18), 14))
        sets |= {
            (group, 100 * group + n): base
            ^ set(rng.sample(range(24), rng.randint(0, 4)))
            for n in range(size)
        }
    postings = [
        (token, (node,), group)
        for (group, node), tokens in sets.items()
        for token in tokens
    ]
    monkeypatch.setattr(group_pairs, "CROWD", 4)
    pairs = group_pairs.pairs_across_groups(
        table(spark, postings, "token long, b struct<node: long>, group long"),
        table(
            spark,
            [(n, len(s), [*s]) for (_, n), s in sets.items()],
            "node long, size long, tokens array<long>",
        ),
        joins.NO_HOT_KEYS,
        Fraction(3, 4),
    )
    candidates = {
        tuple(sorted(pair))
        for pair in pairs.select("a.node", "b.node").distinct().collect()
    }
    cross_group_pairs = {
        (a[1], b[1]): (sets[a], sets[b])
        for a, b in combinations(sets, 2)
        if a[0] != b[0]
    }
    matches = {
        pair
        for pair, (a, b) in cross_group_pairs.items()
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    assert (
        matches
        and matches <= candidates <= set(cross_group_pairs)
        and len(candidates) < len(cross_group_pairs) / 2
    )


def test_salting_hot_keys_does_not_change_clusters(spark, as_on_a_cluster, monkeypatch):
    rng = random.Random(3)
    salted_keys = set()
    original_salt = joins._salt
    base = words(rng, 40)
    duplicate_text = generate_text(rng, 20)
    texts = [
        *(
            " ".join(apply_random_edits(rng, base, rng.randint(1, 2)))
            for _ in range(300)
        ),
        *[duplicate_text] * 150,
        None,
    ]
    rows = list(enumerate(texts))

    def spy_on_salt(skewed_df, other_df, on, *args):
        salted_keys.update(on)
        return original_salt(skewed_df, other_df, on, *args)

    monkeypatch.setattr(joins, "_salt", spy_on_salt)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    documents = table(
        spark,
        [(*row, {"k": 1}) for row in rows],
        f"{DOCUMENT_SCHEMA}, `a.b` map<string, int>",
    )
    assert collect_components(
        cluster_near_duplicates(documents)
    ) == cluster_brute_force(rows)
    assert salted_keys >= {"content", "token", "a", "b", "component"}


def test_pair_must_share_prefix_token_in_every_ordering(spark):
    sets = [
        (1, [1, 2, 3], [[1], [2]]),
        (2, [1, 2, 3], [[1], [2]]),
        (3, [1, 2, 3], [[1], [3]]),
    ]
    posting_type = "struct<place: long, size: long, node: long>"
    pairs = table(
        spark,
        [((0, 3, 1), (0, 3, other)) for other in (2, 3)],
        f"a {posting_type}, b {posting_type}",
    )
    sets = table(
        spark, sets, "node long, tokens array<long>, prefixes array<array<long>>"
    )
    assert sort_rows(jaccard._links(pairs, sets, Fraction(3, 4)).collect()) == [(1, 2)]


def test_flags_one_row_per_cluster_and_preserves_extra_columns(spark):
    rows = [
        (5, "a b", "c", 0),
        (2, "A  b", None, 0),
        (2, "a\nb", "c", 0),
        (7, None, "c", 0),
        (8, None, "c", 0),
    ]
    clusters = cluster_near_duplicates(
        table(spark, rows, f"{DOCUMENT_SCHEMA}, content string, component_id int")
    )
    assert sorted(row.doc_id for row in clusters.collect() if row.is_first) == [2, 7, 8]
    assert clusters.columns == [
        "doc_id",
        "text",
        "content",
        "n_shingles",
        "component_id",
        "is_first",
    ]


def test_keep_first_per_cluster_deduplicates_with_one_text_shuffle(
    spark, as_on_a_cluster
):
    rng = random.Random(4)
    base = words(rng, 80)
    rows = [(n + 10, " ".join(apply_random_edits(rng, base, n % 2))) for n in range(30)]
    singletons = [
        (7, None),
        (8, None),
        (None, None),
        (9, " "),
        (None, "no id"),
        (3, "one id"),
        (3, "two texts"),
    ]
    rows += [rows[0], (None, rows[1][1]), *singletons, *singletons]
    deduped = keep_first_per_cluster(
        table(
            spark,
            [(*row, "r", 1) for row in rows],
            f"{DOCUMENT_SCHEMA}, row string, chosen int",
        )
    )
    assert sort_rows(deduped.collect()) == sort_rows(
        (*row, "r", 1) for row in [rows[0], *singletons]
    )
    plan = (
        deduped._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        plan.count("Exchange") == 2
    ), "one for the rows and one for the keys of the firsts"


def test_ordered_sets_are_independent_of_input_partitioning(spark):
    rng = random.Random(6)
    base = words(rng, 40)
    rows = [
        (bytes([n]), " ".join(apply_random_edits(rng, base, 1)), n, n // 10)
        for n in range(30)
    ]
    input_dfs = [
        table(
            spark,
            rows,
            "content binary, text string, node long, block long",
            partitions,
        )
        for partitions in (1, 7)
    ]
    single_partition, multi_partition = (
        jaccard._build_ordered_sets(df, Fraction(3, 4), 5, 3, 3000).collect()
        for df in input_dfs
    )
    assert sort_rows(single_partition) == sort_rows(multi_partition) and all(
        row.tokens for row in single_partition
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [], DOCUMENT_SCHEMA)).collect() == []
