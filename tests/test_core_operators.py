"""Compare skew-safe operators with brute-force results, using tiny blocks to split every key."""

from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ardoise.operators.core import blocks
from ardoise.operators.core.baskets import find_frequent_pairs
from ardoise.operators.core.components import connected_components
from ardoise.operators.core.joins import skew_join
from ardoise.operators.core.medians import lower_median
from ardoise.operators.core.sizes import fits_broadcast, has_huge_source
from ardoise.operators.identity import find_similar_names
from ardoise.settings import BLOCK_ROWS
from ardoise.sources.scratch import materialize
from ardoise.sources.tables import CUSTOMER_KEYS
from tests.support import make_df, measured, money, collect_sorted_rows, session_with


@pytest.mark.parametrize("session", ["strained", "huge"])
def test_scan_matches_window_functions(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(1)
    data = [
        (
            rng.choice("aaab") if i % 50 else str(i),
            i,
            i % 7,
            rng.choice([i] + [None] * 3),
        )
        for i in rng.sample(range(-150, 150), 200)
    ]
    df = materialize(
        spark.createDataFrame(data, "key string, at long, value long, sparse long")
    )
    assert has_huge_source(df) == (session == "huge")
    actual_df = blocks.scan(
        blocks.assign_blocks(df, "at"),
        ["key"],
        ["at"],
        number=blocks.row_number(),
        so_far=blocks.running_sum("value"),
        overall=blocks.key_sum("sparse"),
        first=blocks.key_first("sparse"),
        last=blocks.key_last("sparse"),
        before=blocks.previous_non_null("sparse"),
        latest=blocks.forward_fill("sparse"),
    )
    window = Window.partitionBy("key").orderBy("at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.sum("sparse").over(unbounded_window),
        F.first("sparse", True).over(unbounded_window),
        F.last("sparse", True).over(unbounded_window),
        F.last("sparse", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last("sparse", True).over(window),
    )
    assert collect_sorted_rows(
        actual_df.drop(blocks.BLOCK_COLUMN)
    ) == collect_sorted_rows(expected_df)


def test_join_block_aggregates_matches_each_row_once(strained):
    df = blocks.assign_blocks(
        strained.range(-20_000, 20_000).selectExpr("id", "id > 9 AS key"), "id"
    )
    sizes_df = blocks.aggregate_blocks(df, ["key"], F.count("*").alias("size"))
    assert collect_sorted_rows(
        blocks.join_block_aggregates(df, sizes_df, ["key"]).groupBy("size").count()
    ) == [
        (19_990, 19_990),
        (20_010, 20_010),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("fan_out", [False, True])
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_skew_join_matches_regular_join(request, session, how, fan_out):
    spark = request.getfixturevalue(session)
    rng = Random(2)
    keys = ["hot"] * 6 + [None, None, "unknown", *"abcdefgh"]
    data = [(rng.choice(keys), i) for i in range(90)]
    df = spark.createDataFrame(data, "k string, at int")
    lookup_rows = list(enumerate(keys[3:7] + keys[9:]))
    lookup_df = materialize(spark.createDataFrame(lookup_rows, "v int, k string"))
    joined_df = skew_join(df, lookup_df, ["k"], how, by=["at"], fan_out=fan_out)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "k", how)
    )


def test_only_small_dataframes_fit_broadcast(spark):
    assert fits_broadcast(materialize(spark.range(1000)))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**15).join(spark.range(10**15), "id"))


def test_lower_median(strained):
    rng = Random(3)
    values = {
        size: [money(rng.randint(-9, 30) / 100) for _ in range(size)]
        for size in range(1, 25)
    }
    histogram = [
        (key, *entry) for key in values for entry in Counter(values[key]).items()
    ]
    histogram_df = strained.createDataFrame(
        histogram, "key int, amount decimal(18,2), n long"
    )
    assert collect_sorted_rows(lower_median(histogram_df, ["key"], "amount", "n")) == [
        (key, median_low(amounts)) for key, amounts in values.items()
    ]


def count_block_summaries(node_metrics: list[tuple[str, int]]) -> int:
    """Count the block summaries of a ``measured`` scan. One task handles all summaries of a key."""
    return min(
        n
        for node, n in node_metrics
        if "Aggregate" in node and blocks.BLOCK_COLUMN in node
    )


def test_previous_distinct_value_uses_few_block_summaries_for_sparse_values(spark):
    session = session_with(spark, {BLOCK_ROWS: "100"})
    rng = Random(7)
    values_by_key = {
        "hot": sorted(rng.sample(range(-(10**15), 10**15), 3000)),
        "lone": [4],
    }
    data = [(key, value) for key, values in values_by_key.items() for value in values]
    df = materialize(session.createDataFrame(data * 2, "key string, at long"))
    with measured(session, "number of output rows") as node_metrics:
        actual = collect_sorted_rows(
            blocks.with_previous_distinct_value(df, ["key"], "at", "before")
        )
    assert actual == [
        (key, value, previous)
        for key, values in values_by_key.items()
        for previous, value in pairwise([None, *values])
    ]
    assert 15 < count_block_summaries(node_metrics) < 60


def test_lower_median_uses_few_block_summaries_for_sparse_amounts(spark):
    session = session_with(spark, {BLOCK_ROWS: "100"})
    rng = Random(8)
    amounts = [
        Decimal(cents) / 100 for cents in rng.sample(range(-(10**17), 10**17), 3000)
    ]
    histogram = [(1, amount, 1) for amount in amounts]
    df = materialize(
        session.createDataFrame(histogram, "key int, amount decimal(18,2), n long")
    )
    with measured(session, "number of output rows") as node_metrics:
        actual = collect_sorted_rows(lower_median(df, ["key"], "amount", "n"))
    assert actual == [(1, median_low(amounts))]
    assert 15 < count_block_summaries(node_metrics) < 60


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_connected_components_of_path_star_and_random_graphs(request, session):
    rng = Random(4)
    edges = [(1, f"{i:03}", f"{i + 1:03}") for i in range(150)]
    edges += [(2, "a:hub", f"{i:03}") for i in range(100)] + [(2, "", "")] * 2
    edges += [
        (-3, str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(110)
    ]

    expected: set[frozenset] = set()
    for scope, *endpoints in edges:
        nodes = frozenset((scope, endpoint) for endpoint in endpoints)
        overlapping = {group for group in expected if group & nodes}
        expected = expected - overlapping | {nodes.union(*overlapping)}

    spark = request.getfixturevalue(session)
    edges_df = spark.createDataFrame(edges, "scope long, a string, b string")
    actual: dict[str, list] = {}
    for scope, node, component in collect_sorted_rows(
        connected_components(edges_df, "scope")
    ):
        actual.setdefault(component, []).append((scope, node))
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_find_similar_names_returns_all_pairs(request, session):
    # Synthetic names: many short ones in one tenant, plus isolated pairs that must be matched
    # without help from any other name.
    rng, alphabet = Random(5), "aabbB \xa0é😀\0"

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            replacement = rng.choice(["", rng.choice(alphabet)])
            name = name[:pos] + replacement + name[pos + rng.randint(0, 1) :]
        return name

    names = {
        0: {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(120)}
    }
    for tenant in range(1, 900):
        name = "".join(
            rng.choices(alphabet[: rng.choice([2, 4, 10])], k=rng.randint(0, 12))
        )
        names[tenant] = {name, add_typos(name)}
    names[900] = {
        "ab" * 150,
        "ab" * 70 + "ba" + "ab" * 79,
        "x" + "ab" * 150 + "y",
        "c" * 300,
    }
    short_names = [
        "".join(chars) for size in range(7) for chars in product("ab", repeat=size)
    ]
    names |= dict(enumerate(combinations(short_names, 2), 901))

    def get_client_key(name):
        return [None, "1", "2"][len(name) % 3]

    expected = [
        (
            tenant,
            a,
            b,
            distance,
            get_client_key(a) is not None and get_client_key(a) == get_client_key(b),
        )
        for tenant, tenant_names in names.items()
        for a, b in combinations(sorted(tenant_names), 2)
        if (
            distance := edit_distance(
                *(" ".join(name.lower().split()) for name in (a, b))
            )
        )
        <= 2
    ]
    rows = [
        {"tenant_id": t, "nom": n, "client_key": get_client_key(n)}
        for t in names
        for n in names[t]
    ]
    customers_df = make_df(request.getfixturevalue(session), CUSTOMER_KEYS, rows)
    assert collect_sorted_rows(find_similar_names(customers_df)) == expected


@pytest.mark.parametrize(
    ("session", "at_least"), [("spark", 3), ("strained", 3), ("strained", 1)]
)
def test_frequent_pairs_are_exact_with_large_baskets(request, session, at_least):
    rng = Random(6)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 30, 30] + [1, 2, 3] * 25
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = request.getfixturevalue(session).createDataFrame(
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    assert collect_sorted_rows(find_frequent_pairs(items_df, at_least)) == sorted(
        (a, b, support[a], support[b], n)
        for (a, b), n in pair_counts.items()
        if n >= at_least
    )
