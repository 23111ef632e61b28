"""Exact geospatial nearest-neighbour search that avoids all-pairs joins in dense areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    least,
    lit,
    sort_array,
    transform,
)

from airledger.functions import geo
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import top_n_per_key
from airledger.operators.ordering import RANGE_NO, split_into_ranges
from airledger.session import materialize

# Added to every search radius to absorb rounding errors from coordinate system conversion.
_TOLERANCE_KM = 1e-9


def find_nearest_neighbours(
    locations: DataFrame, radius_km: float, k: int
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within the radius, breaking ties by lowest ID.

    Stations with identical coordinates form one site and share a single search. Each site's search
    radius is just large enough to find the required stations, and its grid is sized to match. A
    grid cell therefore covers only a few sites, regardless of station density.
    """
    stations = locations.select(
        "location_id", geo.valid_geo_point().alias("site")
    ).dropna()
    # Fetch one extra neighbour because each station also matches itself.
    limit = k + 1
    eligible = top_n_per_key(
        stations, ["site"], ["location_id"], limit, "place_at_site"
    )
    points = materialize(_with_search_radius(eligible, radius_km, limit))

    # Cell sizes are powers of four between the tolerance and the radius: about twenty at most.
    cell_sizes = [row.side for row in points.select("side").distinct().collect()]
    queries = points.filter("place_at_site = 1").select(
        "site",
        "side",
        explode(geo.neighbouring_cells("position", "reach", "side")).alias("cell"),
    )
    targets = points.withColumn(
        "side", explode(lit(cell_sizes).cast("array<double>"))
    ).select(
        expr("location_id AS neighbour_id"),
        expr("site AS neighbour_site"),
        "side",
        geo.grid_cell("position", col("side")).alias("cell"),
    )
    matches = (
        targets.join(queries, ["side", "cell"])
        .withColumn("distance_km", geo.distance_km(col("site"), col("neighbour_site")))
        .filter(col("distance_km") <= radius_km)
        .select("site", "neighbour_id", "distance_km")
    )

    distance_order = ["distance_km", "neighbour_id"]
    per_site = top_n_per_key(matches, ["site"], distance_order, limit)
    neighbours = skew_aware_join(stations, per_site, ["site"]).filter(
        "neighbour_id != location_id"
    )
    nearest = top_n_per_key(neighbours, ["location_id"], distance_order, k)
    return nearest.select("location_id", "row_no", "neighbour_id", "distance_km")


def _with_search_radius(stations: DataFrame, radius_km: float, limit: int) -> DataFrame:
    """Add a search radius (``reach``) covering the nearest stations, and its cell size (``side``).

    Any ``limit`` stations give an upper bound on the radius. Z-order neighbours give a tight one.
    """
    order = ["z_order", "site", "location_id"]
    partitioned, _ = split_into_ranges(
        stations.withColumn("z_order", geo.z_order("site")), order
    )
    window = Window.partitionBy(RANGE_NO).orderBy(*order).rowsBetween(-limit, limit)
    distances = transform("around", lambda other: geo.distance_km(col("site"), other))
    upper_bound = get(sort_array(distances), limit - 1)
    return (
        partitioned.withColumn("around", collect_list("site").over(window))
        .withColumn("reach", least(upper_bound, lit(float(radius_km))) + _TOLERANCE_KM)
        .withColumn("side", expr("pow(4, ceil(log(4, 2 * reach)))"))
        .withColumn("position", geo.to_cartesian("site"))
        .drop("around", "z_order", RANGE_NO)
    )
