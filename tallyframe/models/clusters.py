"""Grouping units, such as patrol beats, that have a similar mix of some category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    element_at,
    expr,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tallyframe.functions.literals import array_literal
from tallyframe.operators.counts import count_groups
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.ordering import with_position
from tallyframe.plans.scratch import materialize

_MAX_ITERATIONS = 1000
_RESTARTS = 20


def cluster_profiles(
    records: DataFrame, unit: str, category: str, k: int, seed: int = 0
) -> DataFrame:
    """Split the units into ``k`` clusters by their *profiles*, their shares of records per value.

    Records with an empty unit or value are ignored. K-means runs until no unit moves, weighted by records,
    so a centre is the profile of its units' pooled records. There are fewer clusters only if there are fewer
    different profiles.

    Returns the unit, its ``cnt``, its ``cluster_no`` (from 1, in order of each cluster's smallest unit) and
    the squared ``distance`` to its centre.
    """
    counts = count_groups(records, unit=unit, val=category)
    counts = materialize(counts.filter((col("unit") != "") & (col("val") != "")))
    profiles = materialize(_build_profiles(counts))
    wanted = profiles.select("profile").distinct().limit(k).count()
    if not wanted:
        return profiles.select("unit", "cnt", lit(1), lit(0.0)).toDF(
            unit, "cnt", "cluster_no", "distance"
        )

    # No SQL function makes a sparse vector, but its JSON form can be parsed as one.
    vector = from_json(
        to_json(struct("profile")), StructType([StructField("profile", VectorUDT())])
    )["profile"]
    points = materialize(profiles.select("unit", "cnt", vector.alias("features")))
    assigned = materialize(
        _fit_kmeans(points, k, wanted, seed).transform(points).drop("features")
    )
    clusters = (
        assigned.groupBy("prediction")
        .agg(F.min("unit").alias("unit"), F.sum("cnt").alias("cnt"))
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.unit)
    number = array_position(
        array_literal((cluster.prediction for cluster in clusters), "int"),
        col("prediction"),
    )
    numbered = assigned.select(
        "unit", col("cnt").alias("unit_cnt"), number.cast("int").alias("cluster_no")
    )
    distances = _compute_squared_distances(
        lookup_join(counts, numbered, ["unit"]), [cluster.cnt for cluster in clusters]
    )
    return distances.toDF(unit, "cnt", "cluster_no", "distance")


def _build_profiles(counts: DataFrame) -> DataFrame:
    """Each unit's ``cnt``, and its ``profile`` in the fields of a sparse vector."""
    values = with_position(counts.select("val").distinct(), ["val"])
    entry = struct((col("pos") - 1).alias("index"), "cnt")
    by_unit = lookup_join(counts, values, ["val"]).groupBy("unit")
    units = by_unit.agg(
        F.sum("cnt").alias("cnt"), sort_array(collect_list(entry)).alias("mix")
    )
    fields = f"0 AS type, {values.count()} AS size, mix.index AS indices, transform(mix.cnt, n -> n / cnt) AS values"
    return units.selectExpr("unit", "cnt", f"struct({fields}) AS profile")


def _compute_squared_distances(
    members: DataFrame, cluster_sizes: list[int]
) -> DataFrame:
    """Each unit's squared distance: its centre's squared length, corrected for the values that the unit has."""
    central = F.sum("cnt") / element_at(
        array_literal(cluster_sizes, "bigint"), col("cluster_no")
    )
    centres = materialize_lookup(
        members.groupBy("cluster_no", "val").agg(central.alias("central"))
    )
    lengths = sorted(
        centres.table.groupBy("cluster_no")
        .agg(expr("sum(central * central)"))
        .collect()
    )
    length = element_at(
        array_literal((length for _, length in lengths), "double"), col("cluster_no")
    )
    correction = expr("sum(pow(cnt / unit_cnt - central, 2) - central * central)")
    by_unit = lookup_join(members, centres, ["cluster_no", "val"]).groupBy(
        "unit", "unit_cnt", "cluster_no"
    )
    return by_unit.agg(greatest(length + correction, lit(0.0)))


def _fit_kmeans(points: DataFrame, k: int, wanted: int, seed: int) -> KMeansModel:
    """K-means can end with an empty cluster; it is then started afresh, with more care over the start."""
    for restart in range(_RESTARTS):
        k_means = KMeans(
            k=k,
            weightCol="cnt",
            tol=1e-10,
            maxIter=_MAX_ITERATIONS,
            initSteps=2 + restart,
        )
        model = k_means.setSeed(seed + restart).fit(points)
        summary = model.summary
        if (
            summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in summary.clusterSizes) == wanted
        ):
            return model
    raise RuntimeError(
        f"no stable split into {wanted} clusters was found in {_RESTARTS} starts"
    )
