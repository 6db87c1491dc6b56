"""Tests comparing the generic operators with brute-force implementations on adversarial inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from coverledger.operators import ancestry, components, near_matches, running
from coverledger.operators.joins import salted_join, skew_join, with_adjacent_events
from tests.builders import make_dataframe

SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, like_a_cluster, configure
):
    configure(SKEW_JOIN_CONFIG)
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    counts_df = facts_df.groupBy("key").count()
    joined_df = (
        skew_join(facts_df, counts_df, "key", "left")
        .groupBy("key")
        .agg(F.max("load"), F.max("count").alias("size"))
    )
    assert {row.key: row.size for row in joined_df.collect()} == {
        0: 10_000,
        **{n: 1 for n in range(30_000) if n % 3},
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_hot_lookup_key_without_aqe(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "1k",
        }
    )
    lookup_df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id")
    facts_df = make_dataframe(spark, {"key": "bigint"}, zip([0, 0, 2500, 7, None]))
    joined_df = salted_join(facts_df, lookup_df, ["key"], "id", "left")
    assert Counter(joined_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_adjacent_events(spark, like_a_cluster):
    rng, start = random.Random(1), date(2026, 1, 1)
    events = [
        (rng.randrange(4), start + timedelta(rng.randrange(30)), n) for n in range(60)
    ]
    probes = [
        (key, start + timedelta(offset)) for key in range(5) for offset in range(-1, 31)
    ]
    schema = {"key": "int", "day": "date"}
    events_df = make_dataframe(spark, {**schema, "n": "int"}, events).selectExpr(
        "key", "day", "struct(n) AS event"
    )
    result_df = with_adjacent_events(
        make_dataframe(spark, schema, probes), events_df, ["key"], "day"
    )

    def find_nearest_event(key, day, is_after):
        candidates = [
            (abs(event_day - day), n)
            for event_key, event_day, n in events
            if event_key == key and (event_day > day) == is_after
        ]
        return min(candidates)[1] if candidates else None

    rows = result_df.selectExpr("key", "day", "last_event.n", "next_event.n").collect()
    assert sorted(rows) == [
        (*probe, find_nearest_event(*probe, False), find_nearest_event(*probe, True))
        for probe in probes
    ]


def test_row_numbers_and_preceding_sums_continue_across_buckets(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), n, rng.randint(-5, 50))
        for n in range(600)
    ]
    bucketed_df = running.bucket_by_range(
        make_dataframe(spark, {"key": "string", "id": "int", "v": "bigint"}, rows),
        ["key", "id"],
    )
    assert (
        bucketed_df.filter("key = 'hot'").select(running.BUCKET_COL).distinct().count()
        > 2
    )

    result_df = running.with_bucketed_row_number(
        bucketed_df, "position", ["id"], within=["key"]
    )
    result_df = running.with_preceding_sum(
        result_df, "before", "v", ["id"], within=["key"]
    )
    for row in result_df.collect():
        preceding = [
            value for key, row_id, value in rows if key == row.key and row_id < row.id
        ]
        assert (row.position, row.before) == (len(preceding) + 1, sum(preceding))


def test_row_numbers_are_consistent_for_hot_and_regular_keys(spark, like_a_cluster):
    num_rows = 4 * running.HOT_KEY_THRESHOLD
    df = spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 30 END AS key"
    )
    numbered_df = running.with_row_number_by_key(df, "position", "key", ["id"])
    expected = "CASE id % 3 WHEN 0 THEN id div 3 + 1 WHEN 1 THEN id % 30 div 3 + 1 END"
    assert numbered_df.selectExpr(
        "count(DISTINCT id)", f"count_if(position <=> {expected})"
    ).first() == (num_rows, num_rows)


def test_preceding_max_continues_across_buckets(spark):
    rows = [(0, 3), (1, 9), (5_000_000, 4), (5_000_001, 12), (9_000_000, 1)]
    bucketed_df = running.bucket_by_value(
        make_dataframe(spark, {"at": "bigint", "v": "bigint"}, rows), "at"
    )
    result_df = running.with_preceding_max(bucketed_df, "best", "v", ["at"]).orderBy(
        "at"
    )
    assert [row.best for row in result_df.collect()] == [None, 3, 9, 9, 12]


def test_medians_are_exact(spark, like_a_cluster):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([7, rng.randint(-10, 10**7)]) for _ in range(size)]
        for size in range(1, 40)
    }
    df = make_dataframe(
        spark,
        {"key": "int", "v": "bigint"},
        [(key, v) for key, values in groups.items() for v in values],
    )
    expected = [(key, median_low(values)) for key, values in groups.items()]
    assert sorted(running.compute_lower_medians(df, "key", "v").collect()) == expected


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, label in components.connected_components(
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges)
    ).collect():
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == {
        component for component in expected.values() if len(component) > 1
    }


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Map nodes to parents: a deep chain, a long cycle with branches, a self-loop, a 2-cycle, a star and random edges."""
    rng = random.Random(5)
    edges = {0: None, **{n: n - 1 for n in range(1, 90)}}
    cycle = rng.sample(range(100, 170), 70)
    edges |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    edges |= {n: rng.choice([n - 1, n - 1, rng.choice(cycle)]) for n in range(170, 230)}
    edges |= {300: 300, 301: 300, 310: 311, 311: 310, 320: None, 330: None}
    edges |= dict.fromkeys(range(400, 550), 320)
    return edges | {n: rng.randrange(600, 680) for n in range(600, 680)}


def get_ancestor_chain(parents: dict, node: int) -> list[int]:
    chain = [node]
    while parents[chain[-1]] is not None and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


def test_finds_roots_and_detects_cycles(spark, parents):
    rows = ancestry.find_roots(
        make_dataframe(spark, {"node": "bigint", "parent": "bigint"}, parents.items())
    ).collect()
    assert len(rows) == len(parents)
    for row in rows:
        chain = get_ancestor_chain(parents, row.node)
        cycle_entry = parents[chain[-1]]
        assert (row.root, row.depth) == (
            (chain[-1], len(chain) - 1) if cycle_entry is None else (None, None)
        )
        assert row.on_loop == (cycle_entry == row.node)


def test_descendants_are_counted_once_even_in_cycles(spark, parents):
    schema = {
        "node": "bigint",
        "parent": "bigint",
        "people": "bigint",
        "worth": "bigint",
    }
    edges_df = make_dataframe(
        spark,
        schema,
        [(node, parent, 1, node * 10**13) for node, parent in parents.items()],
    )
    descendants = {node: {} for node in parents}
    for node in parents:
        for depth, ancestor in list(enumerate(get_ancestor_chain(parents, node)))[1:]:
            descendants[ancestor][node] = depth
    expected = [
        (node, max(depths.values(), default=0), len(depths), sum(depths) * 10**13)
        for node, depths in descendants.items()
    ]
    assert sorted(
        ancestry.sum_descendants(edges_df, ["people", "worth"]).collect()
    ) == sorted(expected)


def is_one_edit(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_on_short_and_very_long_strings(spark, like_a_cluster):
    rng = random.Random(6)
    texts = {
        (rng.randrange(3), "".join(rng.choices("ađ𝒳", k=rng.randint(1, 5))))
        for _ in range(250)
    }
    long_text = "".join(rng.choices("abcđ", k=1500))
    texts |= {
        (9, text)
        for text in (
            long_text,
            long_text[:-1] + "x",
            "x" + long_text,
            long_text[:750] + long_text[751:],
            long_text[2:],
        )
    }
    pairs_df = near_matches.one_edit_pairs(
        make_dataframe(spark, {"block": "int", "text": "string"}, texts),
        "block",
        "text",
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(texts), 2)
        if a[0] == b[0] and is_one_edit(a[1], b[1])
    ]
    assert sorted(pairs_df.collect()) == expected


def test_finds_closest_match_by_hamming_distance(spark):
    rng = random.Random(7)
    candidates, probes = (
        {"".join(rng.choices("123", k=rng.randint(1, 4))) for _ in range(40)}
        for _ in range(2)
    )
    input_dfs = (
        make_dataframe(spark, {"text": "string"}, zip(texts))
        for texts in (probes, candidates)
    )
    expected = []
    for probe in sorted(probes):
        distances = (
            (sum(map(str.__ne__, probe, text)), text)
            for text in candidates
            if len(text) == len(probe)
        )
        if matches := sorted(pair for pair in distances if pair[0] <= 1):
            expected.append((probe, matches[0][1], matches[0][0], len(matches)))
    assert (
        sorted(near_matches.find_hamming_matches(*input_dfs, "text").collect())
        == expected
    )
