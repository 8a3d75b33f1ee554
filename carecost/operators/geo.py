"""Providers and places: the provider directory, postal addresses, geocoding, radius search.

Geocoding joins reference tables instead of calling a web service per row: first the full
address against known address points, then the ZIP against ZIP centroids. Both reference
tables are reduced to one row per key before the join, so a provider can never be doubled,
and latitude and longitude travel together as one struct so they always come from the same
source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions.geo import cell_of, haversine_km, neighbour_cells
from carecost.functions.text import join_nonempty, strip
from carecost.schema import AMOUNTS, CITY, CODE, NAME, NPI, SRC_LINE, STATE, STREET, ZIP


def provider_directory(rows: DataFrame) -> DataFrame:
    """One row per provider with the name and location of its earliest row in file order.

    ``rows`` are service rows after the missing-value drop and ZIP cleaning.
    """
    first = F.min(F.struct(F.col(SRC_LINE), F.col(NAME).alias("name"), F.col(STREET).alias("street"),
                           F.col(CITY).alias("city"), F.col(STATE).alias("state"), F.col(ZIP).alias("zip")))
    return rows.groupBy(NPI).agg(first.alias("_f")).select(
        NPI, "_f.name", "_f.street", "_f.city", "_f.state", "_f.zip")


def format_address(directory: DataFrame) -> DataFrame:
    """``street, city, state, zip`` per provider, skipping null or empty parts."""
    return directory.select(NPI, join_nonempty(["street", "city", "state", "zip"]).alias("address"))


def geocode(directory: DataFrame, address_points: DataFrame, zip_centroids: DataFrame) -> DataFrame:
    """Place each provider by exact address, else by ZIP centroid, else report an error."""
    addressed = directory.select(
        NPI, "zip", join_nonempty(["street", "city", "state", "zip"]).alias("address"))
    # Rows repeating an address (or ZIP) are copies, so any one of them is the point.
    points = (address_points.dropDuplicates(["address"])
              .select("address", F.struct("latitude", "longitude").alias("_by_address")))
    centroids = (zip_centroids.dropDuplicates(["zip"])
                 .select("zip", F.struct("latitude", "longitude").alias("_by_zip")))
    joined = addressed.join(points, "address", "left").join(centroids, "zip", "left")
    point = F.coalesce("_by_address", "_by_zip")
    matched = (F.when(F.col("_by_address").isNotNull(), F.lit("address"))
                .when(F.col("_by_zip").isNotNull(), F.lit("zip")))
    return joined.select(
        NPI, "address", point.latitude.alias("latitude"), point.longitude.alias("longitude"),
        matched.alias("matched_by"),
        F.when(point.isNull(), F.lit("Unable to geocode")).alias("error"),
    )


def geocode_summary(placed: DataFrame) -> DataFrame:
    """One row: providers, placed by address, placed by ZIP, and not placed."""
    return placed.agg(
        F.count(F.lit(1)).alias("providers"),
        F.count_if(F.col("matched_by") == "address").alias("by_address"),
        F.count_if(F.col("matched_by") == "zip").alias("by_zip"),
        F.count_if(F.col("error") == "Unable to geocode").alias("failed"),
    )


def zips_within(centres: DataFrame, zip_centroids: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (centre ``zip``, ``near_zip``, ``distance_km``) of ZIP centroids within a radius.

    ``centres`` has a ``zip`` column. The join is on grid cells (the centre side probes its 27
    neighbouring cells), followed by an exact haversine filter; no cross product is formed.
    """
    cents = zip_centroids.select("zip", "latitude", "longitude").dropDuplicates(["zip"])
    probe = (centres.select("zip").distinct().join(cents, "zip")
             .select(F.col("zip"), F.col("latitude").alias("_lat0"), F.col("longitude").alias("_lon0"),
                     F.explode(neighbour_cells("latitude", "longitude", radius_km)).alias("_cell")))
    build = cents.select(F.col("zip").alias("near_zip"), F.col("latitude").alias("_lat1"),
                         F.col("longitude").alias("_lon1"),
                         cell_of("latitude", "longitude", radius_km).alias("_cell"))
    dist = haversine_km("_lat0", "_lon0", "_lat1", "_lon1")
    return (probe.join(build, "_cell").select("zip", "near_zip", dist.alias("distance_km"))
                 .where(F.col("distance_km") <= radius_km))


def prices_near_zip(stats: DataFrame, zip_centroids: DataFrame, zip_code: str, code: str,
                    radius_km: float) -> DataFrame:
    """Price rows of ``code`` at stored locations whose ZIP centroid lies within the radius."""
    spark = stats.sparkSession
    centre = spark.createDataFrame([(zip_code,)], "zip string")
    near = zips_within(centre, zip_centroids, radius_km).select(
        F.col("near_zip").alias(ZIP), "distance_km")
    rows = stats.where(F.col(CODE) == F.lit(code))
    return rows.join(near, ZIP).select(STREET, ZIP, *AMOUNTS, "provider_count", "distance_km")


def suggest_addresses(placed: DataFrame, address_points: DataFrame, max_edits: int = 4) -> DataFrame:
    """The closest known address for providers whose own address is not known.

    Addresses are compared only when they share the ZIP's first five characters and the house
    number (first word), which is the key of the join. Of those within ``max_edits`` single
    character edits the closest wins, then the least address.
    """
    def parts(df: DataFrame, side: str) -> DataFrame:
        last = F.substring_index("address", ",", -1)
        front = F.lower(F.expr("left(address, length(address) - length(substring_index(address, ',', -1)) - 1)"))
        return (df.where(F.contains("address", F.lit(",")))
                  .withColumn("_zip", F.substring(strip(last), 1, 5)).withColumn(f"_{side}", front)
                  .withColumn("_number", F.substring_index(f"_{side}", " ", 1)))

    unknown = parts(placed.where(F.col("matched_by").isNull() | (F.col("matched_by") == "zip"))
                          .select(NPI, "address"), "own")
    known = parts(address_points.select("address", "latitude", "longitude").distinct(), "known")
    known = known.withColumnRenamed("address", "suggested")
    close = (unknown.join(known, ["_zip", "_number"])
                    .withColumn("edits", F.levenshtein("_own", "_known", max_edits)).where(F.col("edits") >= 0))
    best = F.min(F.struct("edits", "suggested", "latitude", "longitude")).alias("_best")
    return close.groupBy(NPI, "address").agg(best).select(
        NPI, "address", "_best.suggested", "_best.edits", "_best.latitude", "_best.longitude")


__all__ = ["format_address", "geocode", "geocode_summary", "prices_near_zip", "provider_directory",
           "suggest_addresses", "zips_within"]
