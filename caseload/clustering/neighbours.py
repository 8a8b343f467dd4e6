"""K-nearest-neighbour search and neighbour graph construction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.clustering.points import CATEGORY, Points
from caseload.clustering.spatial_search import find_nearest_targets
from caseload.operators.joins import lookup_join
from caseload.operators.staging import checkpoint, spread, stage
from caseload.session import SLICE_ROWS, get_size_limit, get_parallelism

N_NEIGHBOURS = 20

_LOCATION_KEYS = [CATEGORY, "point"]


def find_nearest_neighbours(
    df: DataFrame,
    n_dims: int,
    count: int = N_NEIGHBOURS,
    leeway: float = 0.0,
    mark_mutual: bool = False,
) -> DataFrame:
    """Return ``neighbour_no``, ``neighbour_id`` and ``distance`` for rows of ``category``, ``row_id`` and ``point``.

    Ties are broken by the smaller id, so only the first ``count + 1`` rows at a location can be neighbours. Rows at
    the same location share one candidate list, so the search runs once per location, regardless of duplicates.

    ``mark_mutual`` adds ``is_mutual``, which is true if the row is also among its neighbour's neighbours. This
    requires unique row ids. Otherwise two ids don't identify a single pair of rows, and the column is omitted.
    """
    df = spread(checkpoint(df), "row_id")
    # The hash is redundant as a key, but sorting by a number first is much faster than sorting by an array.
    hashed = df.withColumn("hash", F.xxhash64("point"))
    location_window = Window.partitionBy("hash", *_LOCATION_KEYS).orderBy("row_id")
    eligible = hashed.withColumn("nth", F.row_number().over(location_window)).filter(
        F.col("nth") <= count + 1
    )
    if mark_mutual and df.selectExpr("count(DISTINCT row_id) = count(*)").first()[0]:
        unbounded_window = location_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        with_members = eligible.withColumn(
            "members", F.collect_list("row_id").over(unbounded_window)
        )
        locations = with_members.filter(f"nth = 1 AND {CATEGORY} IS NOT NULL").select(
            *_LOCATION_KEYS, "members"
        )
        return _find_neighbours_with_mutual_flag(
            df, Points(locations, (CATEGORY,), n_dims).stored(), count, leeway
        )

    eligible = checkpoint(eligible.drop("hash"))
    targets = Points(
        eligible.withColumnRenamed("row_id", "point_id"), (CATEGORY,), n_dims
    )
    locations = targets.with_frame(
        eligible.filter(F.col("nth") == 1).select(*_LOCATION_KEYS)
    )
    return _explode_neighbours(
        lookup_join(
            df,
            find_nearest_targets(locations, targets, count + 1, leeway),
            _LOCATION_KEYS,
            "inner",
        ),
        count,
    )


def build_symmetric_graph(neighbours: DataFrame) -> DataFrame:
    """Return one edge ``id_a < id_b`` per pair of neighbours, with ``weight`` 1 if they are mutual and 0.5 otherwise.

    No shuffle is needed if the input has an ``is_mutual`` column.
    """
    endpoints = ("row_id", "neighbour_id")
    edge_keys = F.least(*endpoints).alias("id_a"), F.greatest(*endpoints).alias("id_b")
    if "is_mutual" in neighbours.columns:
        deduplicated = neighbours.filter("NOT is_mutual OR row_id < neighbour_id")
        return deduplicated.select(
            *edge_keys,
            F.when(F.col("is_mutual"), 1.0).otherwise(0.5).alias("weight"),
            "distance",
        )
    return neighbours.groupBy(*edge_keys).agg(
        (F.count("*") / 2).alias("weight"), F.min("distance").alias("distance")
    )


def _explode_neighbours(
    candidates: DataFrame,
    count: int,
    *passthrough_columns: str,
    among: Column | None = None,
) -> DataFrame:
    """Explode each row's candidate ``ids`` and ``distances`` into its first ``count`` neighbours, excluding itself."""
    self_index = F.nullifzero(F.array_position("ids", F.col("row_id"))) - 1
    pairs = candidates.withColumn("own", self_index).select(
        "*", F.posexplode("ids").alias("pos", "neighbour_id")
    )
    neighbour_no = F.when(F.col("pos") > F.col("own"), F.col("pos")).otherwise(
        F.col("pos") + 1
    )
    return (
        (pairs if among is None else pairs.filter(among))
        .withColumns(
            {"neighbour_no": neighbour_no, "distance": F.expr("distances[pos]")}
        )
        .filter(
            (F.col("neighbour_id") != F.col("row_id"))
            & (F.col("neighbour_no") <= count)
        )
        .select(
            "row_id", "neighbour_no", "neighbour_id", "distance", *passthrough_columns
        )
    )


def _find_neighbours_with_mutual_flag(
    df: DataFrame, locations: Points, count: int, leeway: float
) -> DataFrame:
    """Return all neighbours with ``is_mutual``, given locations whose ``members`` are the eligible neighbour rows.

    Both directions of a pair share the partition key ``venue``. Most of a location's neighbours have the same key, so
    its candidate list is shuffled roughly once and only then exploded into one row per member and neighbour.
    """
    targets = locations.with_frame(
        locations.frame.select(*_LOCATION_KEYS, F.explode("members").alias("point_id"))
    )
    candidates = find_nearest_targets(
        locations, targets, count + 1, leeway, with_venues=True
    )
    candidates = stage(candidates, n_members="coalesce(sum(size(members)), 0)")

    # Set the partition count explicitly, since AQE would size the partitions by the data before it is exploded.
    spark = df.sparkSession
    n_partitions = max(
        get_parallelism(spark),
        candidates.observed["n_members"] // get_size_limit(spark, SLICE_ROWS),
    )
    partitioned = (
        candidates.frame.select(CATEGORY, "members", "ids", "distances", "venues")
        .withColumn("venue", F.explode(F.array_distinct("venues")))
        .repartition(n_partitions, CATEGORY, "venue")
        .withColumn("row_id", F.explode("members"))
    )
    pairs = _explode_neighbours(
        partitioned, count, CATEGORY, "venue", among=F.expr("venues[pos] = venue")
    )
    endpoints = ("row_id", "neighbour_id")
    pair_window = Window.partitionBy(
        F.greatest(*endpoints), F.least(*endpoints), "venue", CATEGORY
    )
    member_neighbours = pairs.withColumn(
        "is_mutual", F.count("*").over(pair_window) > 1
    ).drop(CATEGORY, "venue")

    # Rows beyond the first count + 1 at a location are never selected as neighbours, so their pairs can't be mutual.
    full_locations = candidates.narrowed(
        lambda frame: frame.filter(F.size("members") > count)
    )
    overflow_rows = lookup_join(df, full_locations, _LOCATION_KEYS, "inner").filter(
        "NOT array_contains(members, row_id)"
    )
    return member_neighbours.unionByName(
        _explode_neighbours(overflow_rows, count).withColumn("is_mutual", F.lit(False))
    )
