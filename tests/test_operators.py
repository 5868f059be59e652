"""Tests for the generic operators against native Spark and brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recallmill.operators import distributions
from recallmill.operators.components import component_roots
from recallmill.operators.joins import lookup_join
from recallmill.operators.near_matches import one_edit_links
from recallmill.operators.ordering import OrderedGroups, number_rows
from recallmill.operators.sampling import sample_per_group
from recallmill.operators.shaping import flatten_document
from recallmill.operators.sketches import find_frequent_values
from tests.compare import rows


@pytest.fixture
def skewed(spark):
    """Return 9,000 skewed rows: one third with key 0 and one third with a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(9000, numPartitions=16).withColumn("key", key.cast("long"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert rows(lookup_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_spreads_hot_keys_across_partitions(spark, skewed, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    joined_df = lookup_join(skewed, spark.range(500).toDF("key"), ["key"])
    assert (
        max(
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 1200
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_detection_uses_key_source_without_evaluating_input(spark, skewed):
    failing_df = skewed.where(F.raise_error(F.lit("computed")).isNull())
    joined_df = lookup_join(
        failing_df, spark.range(500).toDF("key"), ["key"], key_source=skewed
    )
    assert joined_df.columns[0] == "key"


def test_sliced_groups_match_plain_windows(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def apply_window_functions(groups):
        return (
            groups.with_previous("before", F.nullif(F.col("id") % 4, F.lit(0)))
            .where((F.col("id") < 2000) | (F.col("id") > 7000))
            .with_next("after", F.col("id"))
            .with_running_total("so_far", F.col("id"))
            .as_one_group()
            .with_running_total("overall", F.lit(1))
            .result()
            .select("id", "key", "before", "after", "so_far", "overall")
        )

    groups = OrderedGroups(skewed.fillna(-1), ["key"], ["id"])
    sliced = groups.sliced()
    assert rows(apply_window_functions(sliced)) == rows(apply_window_functions(groups))
    assert sliced.rows.where("key = 0").select("_slice").distinct().count() > 1


def test_number_rows_matches_window_row_number(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df, order_by = skewed.fillna(-1), [F.desc("id")]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert rows(number_rows(df, ["key"], order_by, "n")) == rows(
        df.withColumn("n", row_number)
    )


def find_component_roots(edges):
    """Return (node, root) for each non-root node, where root is the smallest node in its component."""
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1400), 400)
    hub_edges = [(9999, node) for node in range(2000, 2300)]
    edges = [*itertools.pairwise(chain), *hub_edges, (5000, 5000)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    roots_df = component_roots(spark.createDataFrame(edges, "one long, other long"))
    assert rows(roots_df) == find_component_roots(edges)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_links_match_brute_force_components(spark):
    rng = random.Random(1)
    entries = {
        (rng.choice("xy"), "".join(rng.choices("abcé🌶", k=rng.randint(1, 6))))
        for _ in range(300)
    }
    entries |= {
        ("z", "ab"),
        ("z", "ba"),
        ("z", "q" * 3000 + "r"),
        ("z", "q" * 3000 + "s"),
    }
    brute_force_pairs = [
        (left, right)
        for (left_block, left), (right_block, right) in itertools.combinations(
            entries, 2
        )
        if left_block == right_block and is_one_edit_apart(left, right)
    ]
    edges = rows(
        one_edit_links(spark.createDataFrame(entries, "b string, t string"), "b", "t")
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert find_component_roots(edges) == find_component_roots(brute_force_pairs)


def test_box_statistics_match_hand_computed_values(spark):
    samples = {
        "ties": [1, 2, 3, 4, 5, 100],
        "on fences": [-1, 2, 3, 4, 7],
        "no spread": [-50, 10, 10, 10, 11],
        "single": [7, None],
    }
    df = spark.createDataFrame(
        [(k, v) for k in samples for v in samples[k]], "k string, v int"
    )
    counts = distributions.histogram(df, ["k"], F.col("v"))
    assert rows(distributions.box_statistics(counts, ["k"])) == [
        ("no spread", 5, 10, 10, 10, 10, 10, 11, 2),
        ("on fences", 5, 2, 3, 4, -1, 7, 7, 0),
        ("single", 1, 7, 7, 7, 7, 7, 7, 0),
        ("ties", 6, 2.25, 3.5, 4.75, 1, 5, 100, 1),
    ]


def test_rank_sum_test_handles_large_counts_and_ties(spark):
    large_count = 10**12
    counts = [
        ("a", 1, large_count),
        ("a", 2, large_count),
        ("b", 2, large_count),
        ("c", 2, 1),
    ]
    df = spark.createDataFrame(counts, "k string, value int, n long")
    result_df = distributions.rank_sum_test(
        df, "k", [("a", "b"), ("b", "c"), ("c", "d")]
    )
    assert rows(result_df, "group_a", "prob_smaller", "z") == [
        ("a", 0.75, pytest.approx((0.75 * large_count) ** 0.5)),
        ("b", 0.5, None),
        ("c", None, None),
    ]


def test_sample_depends_on_seed_but_not_partitioning(skewed, configure):
    def collect_sample(df, seed):
        return rows(sample_per_group(df, ["key"], "id", 2, seed))

    baseline = collect_sample(skewed, 1)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sample(skewed.repartition(5), 1)
        == baseline
        != collect_sample(skewed, 2)
    )


def test_sampling_is_uniform_within_groups(spark):
    df = spark.range(20_000).withColumn("key", F.floor(F.col("id") / 10))
    counts = Counter(
        row_id % 10
        for (row_id,) in rows(sample_per_group(df, ["key"], "id", 3, 0), "id")
    )
    assert all(520 < counts[position] < 680 for position in range(10))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 50, "")
        .when(bucket < 89, "just short")
        .when(bucket < 400, None)
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(200_000, numPartitions=7).select(value.alias("v"))
    [(_, frequent_value, count)] = rows(
        find_frequent_values(df, ["v"], min_share=0.05, tolerance=0.01)
    )
    assert frequent_value == "" and abs(count - 10_000) <= 2000


def test_flatten_document_preserves_null_leaves_and_array_indices(spark):
    document = spark.range(1).selectExpr(
        "array(struct(1 AS n, string(NULL) AS s)) AS l", "DATE '2020-01-02' AS d"
    )
    assert rows(flatten_document(document)) == [
        ("d", None, "2020-01-02"),
        ("l.0.n", 1.0, None),
        ("l.0.s", None, None),
    ]
