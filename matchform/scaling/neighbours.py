"""K-nearest-neighbour search for low-dimensional points, using a balanced grid index."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.scaling.cells import search_cells
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize

CELL_POINTS = 1024
_PROBES_PER_STEP = 256

# A grid axis: (SQL expression projecting a point onto the axis, bin boundaries).
Axis = tuple[str, list[float]]


def nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    k: int,
    radius_factor: float = 1.0,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Find the ``k`` nearest ``other`` ids for each unique ``id`` and its ``point`` array.

    Each point searches its own cell to get a search radius, then the cells within ``radius_factor``
    times that radius. A factor of 1 is exact; 0.5 searches several times fewer cells with little
    loss of recall. Duplicate points are queried once, and at most ``k + 1`` are kept as candidates.
    """
    num_candidates = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    members = materialize(
        points.withColumn("copy_no", duplicate_rank).filter(
            F.col("copy_no") <= num_candidates
        )
    )
    axes = _build_grid(members, dimensions, cell_points)
    members = materialize(members.withColumn("cell", F.expr(_cell_id_sql(axes))))
    distinct_points = members.filter("copy_no = 1").select("point", "cell")
    members = members.selectExpr("point", "cell", "id AS other")
    schema = members.select("point", "other").schema.add("distance", "double")

    def search(probes: DataFrame) -> DataFrame:
        return search_cells(
            probes, members, ["cell"], partial(_nearest_in_cell, num_candidates), schema
        )

    candidates = materialize(
        search(distinct_points.withColumn("radius", F.lit(np.inf)))
    )
    if axes:
        radius = f"if(count(1) = {num_candidates}, max(distance), double('infinity')) AS radius"
        search_radii = (
            _top_k_by_distance(candidates, "point", num_candidates)
            .groupBy("point")
            .agg(F.expr(radius))
        )
        candidates = candidates.union(
            search(
                materialize(_find_candidate_cells(search_radii, axes, radius_factor))
            )
        )
    nearest = _top_k_by_distance(candidates, "point", num_candidates).drop(
        "neighbour_no"
    )
    neighbours = join_lookup(points, nearest, ["point"]).filter("id <> other")
    return _top_k_by_distance(neighbours, "id", k).select(
        "id", "neighbour_no", "other", "distance"
    )


def _top_k_by_distance(candidates: DataFrame, key: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance", "other"))
    return candidates.withColumn("neighbour_no", rank).filter(
        F.col("neighbour_no") <= k
    )


def _build_grid(members: DataFrame, dimensions: int, cell_points: int) -> list[Axis]:
    """Build a balanced grid by binning the principal axes at quantiles, wider axes more finely."""
    pairs = list(combinations_with_replacement(range(dimensions), 2))
    covariance_exprs = [f"covar_pop(point[{i}], point[{j}])" for i, j in pairs]
    num_points, *covariances = members.selectExpr("count(1)", *covariance_exprs).first()
    if num_points <= cell_points:
        return []
    covariance = np.zeros((dimensions, dimensions))
    covariance[np.triu_indices(dimensions)] = covariances
    variances, directions = np.linalg.eigh(covariance, UPLO="U")
    std_devs = np.sqrt(np.abs(variances))
    bins_per_axis = np.ones(dimensions, int)
    while bins_per_axis.prod() * cell_points < num_points:
        bins_per_axis[np.argmax(std_devs / bins_per_axis)] += 1
    coordinates, quantiles = [], []
    for direction, num_bins in zip(
        directions.T[bins_per_axis > 1], bins_per_axis[bins_per_axis > 1]
    ):
        coordinate = " + ".join(
            f"point[{i}] * {weight}D" for i, weight in enumerate(direction)
        )
        coordinates.append(f"({coordinate})")
        quantiles.append(
            f"percentile_approx({coordinate}, {_array_literal_sql(np.arange(1, num_bins) / num_bins)})"
        )
    splits_per_axis = members.selectExpr(*quantiles).first()
    return [
        (coordinate, sorted(set(splits)))
        for coordinate, splits in zip(coordinates, splits_per_axis)
    ]


def _array_literal_sql(values: Sequence[float]) -> str:
    return "array(" + ", ".join(f"double('{value}')" for value in values) + ")"


def _cell_id_sql(axes: Sequence[Axis]) -> str:
    cell_id = "0L"
    for coordinate, splits in axes:
        bin_index = (
            f"size(filter({_array_literal_sql(splits)}, cut -> cut < {coordinate}))"
        )
        cell_id = f"({cell_id}) * {len(splits) + 1} + {bin_index}"
    return cell_id


def _find_candidate_cells(
    search_radii: DataFrame, axes: Sequence[Axis], radius_factor: float
) -> DataFrame:
    """Find the other cells within each point's scaled search radius, pruning one axis at a time."""
    cells = search_radii.selectExpr(
        "*", f"{_cell_id_sql(axes)} AS own", "0L AS cell", "0D AS gap"
    )
    for coordinate, splits in axes:
        edges = _array_literal_sql([-np.inf, *splits, np.inf])
        axis_distance = f"greatest({edges}[slice] - {coordinate}, {coordinate} - {edges}[slice + 1], 0D)"
        cells = (
            cells.selectExpr("*", f"explode(sequence(0, {len(splits)})) AS slice")
            .selectExpr(
                "point",
                "radius",
                "own",
                f"cell * {len(splits) + 1} + slice AS cell",
                f"gap + pow({axis_distance}, 2) AS gap",
            )
            .filter(f"sqrt(gap) < radius * {radius_factor}")
        )
    return cells.filter("cell <> own").select("point", "cell", "radius")


def _nearest_in_cell(wanted: int, probes: pa.Table, members: pa.Table) -> pa.Table:
    probe_points, member_points = (
        table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for table in (probes, members)
    )
    wanted, squared_norms = min(wanted, len(member_points)), (member_points**2).sum(
        axis=1
    )
    batches = np.array_split(probe_points, len(probe_points) // _PROBES_PER_STEP + 1)
    batch_indices = (
        np.argpartition(squared_norms - 2 * batch @ member_points.T, wanted - 1)
        for batch in batches
    )
    probe_indices = np.repeat(np.arange(len(probe_points)), wanted)
    member_indices = np.concatenate(
        [indices[:, :wanted].flatten() for indices in batch_indices]
    )
    distances = np.linalg.norm(
        probe_points[probe_indices] - member_points[member_indices], axis=1
    )
    within_radius = distances < probes["radius"].to_numpy()[probe_indices]
    return pa.table(
        {
            "point": probes["point"].take(probe_indices[within_radius]),
            "other": members["other"].take(member_indices[within_radius]),
            "distance": distances[within_radius],
        }
    )
