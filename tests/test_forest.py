import math
from collections import defaultdict

import numpy as np
import pytest

from deskpulse.models.forest import ForestStore, calibrate, fit_forest, score_rows
from deskpulse.operators.rows import create_literal_df
from tests.support import collect_sorted_tuples

FEATURES = ["hr", "pace"]


def readings(spark, points):
    rows = [(row_id, *point) for row_id, point in enumerate(points)]
    return create_literal_df(spark, rows, "id int, hr double, pace double")


def scores(spark, forest, points):
    return [
        score
        for _, score in collect_sorted_tuples(
            score_rows(readings(spark, points), forest), "id", "score"
        )
    ]


@pytest.fixture(scope="module")
def points():
    """Return typical readings, one third of which are duplicates of a single point."""
    rng = np.random.default_rng(5)
    random_points = np.column_stack(
        [rng.normal(140, 18, 2_000).round(), rng.normal(6, 2, 2_000).round(2)]
    )
    return [*map(tuple, random_points.tolist()), *[(140.0, 6.0)] * 1_000]


@pytest.fixture(scope="module")
def training(spark, points):
    return readings(spark, [*points, (None, 5.0), (math.nan, 5.0), (120.0, math.inf)])


@pytest.fixture(scope="module")
def forest(training):
    return calibrate(fit_forest(training, FEATURES, ["id"]), training)


def collect_trees(forest):
    """Return each tree as a mapping from parent ID to child nodes."""
    trees = defaultdict(lambda: defaultdict(list))
    for node in forest.nodes.to_pylist():
        trees[node["tree_id"]][node["parent_id"]].append(node)
    return list(trees.values())


def test_nodes_partition_points_with_tight_bounding_boxes(forest, points):
    assert len(collect_trees(forest)) == 50
    training_points = set(points)
    for tree in collect_trees(forest):
        assert [root["point_count"] for root in tree[None]] == [256]
        for node in [node for nodes in tree.values() for node in nodes]:
            feature = node["cut_feature"]
            children = tree.get(node["node_id"], [])
            if feature is None:
                assert not children and node["cut_value"] is None
                assert (
                    (node["hr_min"], node["pace_min"])
                    == (node["hr_max"], node["pace_max"])
                    in training_points
                )
                continue
            left, right = children
            assert left[f"{feature}_max"] <= node["cut_value"] < right[f"{feature}_min"]
            assert left["point_count"] + right["point_count"] == node["point_count"]
            assert all(
                node[name] == min(left[name], right[name])
                for name in ("hr_min", "pace_min")
            )
            assert all(
                node[name] == max(left[name], right[name])
                for name in ("hr_max", "pace_max")
            )


def test_cuts_are_range_weighted_and_uniformly_placed(forest):
    cuts = forest.nodes.to_pandas().dropna(subset="cut_feature")
    hr_range = cuts.hr_max - cuts.hr_min
    pace_range = cuts.pace_max - cuts.pace_min
    is_hr_cut = cuts.cut_feature == "hr"
    assert is_hr_cut.mean() == pytest.approx(
        (hr_range / (hr_range + pace_range)).mean(), abs=0.02
    )
    relative_positions = ((cuts.cut_value - cuts.hr_min) / hr_range)[is_hr_cut]
    assert list(relative_positions.quantile([0.1, 0.5, 0.9])) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.03
    )


def test_sampling_is_uniform_when_rows_exceed_total_sample_size(spark):
    df = spark.range(200_000).selectExpr("id", "double(id) AS hr", "0D AS pace")
    leaves = (
        fit_forest(df, FEATURES, ["id"], trees=10)
        .nodes.to_pandas()
        .query("cut_feature.isnull()")
    )
    assert leaves.hr_min.nunique() == 2_560
    assert list(leaves.hr_min.quantile([0.25, 0.75])) == pytest.approx(
        [50_000, 150_000], abs=7_000
    )


def test_forest_depends_on_seed_but_not_row_order(forest, training):
    assert (
        fit_forest(training.repartition(7, "pace"), FEATURES, ["id"]).nodes
        == forest.nodes
    )
    assert fit_forest(training, FEATURES, ["id"], seed=1).nodes != forest.nodes


def test_scores_match_reference_tree_traversal(spark, forest, points):
    def score_subtree(tree, node, point, depth):
        distance = sum(
            max(node[f"{name}_min"] - point[name], point[name] - node[f"{name}_max"], 0)
            for name in point
        )
        range_sum = sum(node[f"{name}_max"] - node[f"{name}_min"] for name in point)
        if node["cut_feature"] is None:
            return (
                1 / depth
                if distance
                else 1 / (depth + math.log2(1 + node["point_count"]))
            )
        child = tree[node["node_id"]][point[node["cut_feature"]] > node["cut_value"]]
        separation_prob = distance / (distance + range_sum)
        return separation_prob / depth + (1 - separation_prob) * score_subtree(
            tree, child, point, depth + 1
        )

    test_points = [*points[:30], (140.0, 6.0), (0.0, 6.0), (141.5, 60.0), (-1e9, 1e9)]
    trees = collect_trees(forest)
    raw_scores = [
        np.mean(
            [
                score_subtree(tree, tree[None][0], dict(zip(FEATURES, point)), 1)
                for tree in trees
            ]
        )
        for point in test_points
    ]
    assert scores(spark, forest, test_points) == pytest.approx(
        [2 * score / forest.raw_threshold for score in raw_scores]
    )


def test_threshold_is_99th_percentile_and_separates_outliers_from_inliers(
    spark, forest, points
):
    assert (
        sorted(scores(spark, forest, points))[math.ceil(0.99 * len(points)) - 1] == 2.0
    )
    mean = np.mean(points, axis=0)
    stddev = np.std(points, axis=0)
    outliers = mean + stddev * [(5.1, 0), (-5.1, 0), (0, 10), (0, -10), (5.1, 5.1)]
    inliers = mean + stddev * np.random.default_rng(6).uniform(-1, 1, (500, 2))
    assert (
        min(scores(spark, forest, outliers.tolist()))
        > 2.0
        > max(scores(spark, forest, inliers.tolist()))
    )


def test_score_is_null_for_invalid_features_and_finite_for_extreme_values(spark):
    extremes = [
        (1.7e308, -1.7e308),
        (-1.7e308, 1.7e308),
        (5e-324, 0.0),
        (0.0, 0.0),
        (-0.0, 0.0),
    ]
    df = readings(spark, extremes)
    forest = calibrate(fit_forest(df, FEATURES, ["id"], trees=5), df)
    actual = scores(
        spark,
        forest,
        [(None, 1.0), (math.nan, 1.0), (1.0, -math.inf), (1.7e308, 1.7e308), *extremes],
    )
    assert actual[:3] == [None] * 3 and all(
        0 < score < math.inf for score in actual[3:]
    )


@pytest.mark.parametrize("few", [[], [(140.0, 6.0)] * 3])
def test_degenerate_forest_does_not_alert_on_training_rows(spark, output, few):
    df = readings(spark, few)
    store = ForestStore(spark, output, FEATURES)
    store.save(calibrate(fit_forest(df, FEATURES, ["id"]), df))
    assert 0 <= scores(spark, store.load(), [(140.0, 6.0)])[0] <= 2.0


def test_save_and_load_preserves_scores(spark, output, forest, points):
    assert ForestStore(spark, output, FEATURES).load() is None
    ForestStore(spark, output, FEATURES).save(forest)
    loaded = ForestStore(spark, output, FEATURES).load()
    assert (loaded.trees, loaded.sample_size, loaded.seed, loaded.version) == (
        50,
        256,
        0,
        1,
    )
    assert scores(spark, loaded, points[:200]) == scores(spark, forest, points)[:200]


def test_rejects_forest_too_large_to_broadcast(training):
    with pytest.raises(ValueError, match="sample_size"):
        fit_forest(training, FEATURES, ["id"], trees=10_000)
