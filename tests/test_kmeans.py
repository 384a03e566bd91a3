import numpy as np
import pytest

from deskpulse.models.kmeans import fit_kmeans
from deskpulse.operators.rows import create_literal_df
from deskpulse.plans.telemetry.athletes import vitals_effort_zones
from deskpulse.sources.tables import read_table
from tests.support import data_folder, stored

FEATURES = ["hr", "pace"]


def assert_converged(clustered_df, num_zones):
    pdf = clustered_df.toPandas()
    scales = pdf[FEATURES].std(ddof=0).replace(0, 1).to_numpy()
    by_zone = pdf.groupby("zone")
    centroids = by_zone[["centre_hr", "centre_pace"]].first()
    assert list(centroids.index) == list(range(1, num_zones + 1))
    assert centroids.values.tolist() == sorted(centroids.values.tolist())
    distances = np.linalg.norm(
        (pdf[FEATURES].values[:, None] - centroids.values) / scales, axis=2
    )
    assert (
        distances[np.arange(len(pdf)), pdf.zone - 1] <= distances.min(axis=1) + 1e-9
    ).all()
    assert (
        np.linalg.norm(
            (by_zone[FEATURES].mean().values - centroids.values) / scales, axis=1
        ).max()
        <= 0.01
    )


def test_effort_zones_converge_and_are_saved(spark, output):
    clustered_df = vitals_effort_zones(spark, data_folder("sf0.01"), output)
    assert_converged(clustered_df, 5)
    saved_centroids = stored(
        spark, output, "effort_zones", "zone", "centre_hr", "centre_pace"
    )
    assert saved_centroids == sorted(
        clustered_df.select("zone", "centre_hr", "centre_pace").distinct().collect()
    )


def test_partitioning_does_not_change_centroids(spark):
    df = read_table(spark, data_folder("sf0.01"), "vitals_history").dropna()
    assert fit_kmeans(df, FEATURES, 5) == fit_kmeans(
        df.repartition(7, "pace"), FEATURES, 5
    )


@pytest.mark.parametrize(
    ("points", "zones"),
    [
        ([(140.0, 6.0)] * 4, 1),
        ([(1 / 3, 6.0), (140.0, 6.0), (140.0, 6.0), (141.0, 6.0)], 3),
        ([(140.0 + i, 6.0) for i in range(30)] + [(1e12, 6.0)], 5),
    ],
    ids=["one point", "few points", "an outlier puts all others into one grid cell"],
)
def test_no_empty_or_missing_clusters(spark, points, zones):
    df = create_literal_df(spark, points, "hr double, pace double")
    assert_converged(fit_kmeans(df, FEATURES, 5).assign(df, "zone"), zones)
