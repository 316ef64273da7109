"""Where drones are when an alert comes, and where they should be stationed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwing.functions import json as J
from parkwing.operators.layout import materialize
from parkwing.operators.messages import RECORD_KEY
from parkwing.operators.ordering import with_prior_max
from parkwing.plans.messages import messages, narrow_records
from parkwing.plans.tickets import drones, tickets

EARTH_KM = 6371.0
# Kilometres to a degree of latitude and of longitude around New York.
KM_PER_DEGREE = {"latitude": 111.2, "longitude": 84.2}


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on a sphere of the earth's size (haversine formula)."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(
        F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_drone_for_alerts(spark: SparkSession, tables_dir: str, max_minutes: int = 10) -> DataFrame:
    """For each alert the other drone that was nearest, by its last position of up to ``max_minutes`` before.

    Each alert asks every drone of the fleet once.  Questions and positions are
    put in one order of time, so a drone's last position is the largest one
    before the question, and a busy drone is still spread over tasks."""
    m = F.col(J.PARSED)
    placed = narrow_records(J.with_parsed(messages(spark, tables_dir)), "timestamp", J.as_double(J.get(m, "Latitude")).alias("lat"),
                            J.as_double(J.get(m, "Longitude")).alias("lon"), J.as_string(J.get(m, "DroneID")).alias("sender"),
                            J.is_alert(m).alias("is_alert"))
    placed = materialize(placed.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"), "positions")
    fleet = drones(spark, tables_dir).select("drone_id")
    place = F.struct("timestamp", "partition", "offset", "topic", "lat", "lon")
    seen = placed.join(fleet, F.col("sender") == F.col("drone_id")).select(
        "drone_id", F.struct("timestamp", F.lit(0).alias("asks")).alias("moment"), place.alias("place"))
    alerts = placed.where("is_alert")
    asked = alerts.join(F.broadcast(fleet.agg(F.collect_set("drone_id").alias("fleet")))).select(
        F.explode("fleet").alias("drone_id"), F.struct("timestamp", F.lit(1).alias("asks")).alias("moment"), place.alias("alert"), "sender")
    both = seen.unionByName(asked, allowMissingColumns=True)
    last = with_prior_max(both, ["drone_id"], "moment", "place", "last").where("moment.asks = 1 AND NOT drone_id <=> sender")
    age = F.unix_micros("alert.timestamp") - F.unix_micros("last.timestamp")
    near = last.where(age <= max_minutes * 60_000_000).select(
        *[F.col(f"alert.{c}") for c in RECORD_KEY], F.struct(
            great_circle_km(F.col("alert.lat"), F.col("alert.lon"), F.col("last.lat"), F.col("last.lon")).alias("km"),
            "drone_id", F.col("last.timestamp").alias("at")).alias("near"))
    best = near.groupBy(*RECORD_KEY).agg(F.min("near").alias("near"))
    return alerts.select(*RECORD_KEY).join(best, RECORD_KEY, "left").select(
        *RECORD_KEY, F.col("near.drone_id").alias("nearest_drone"), F.col("near.km").alias("distance_km"), F.col("near.at").alias("last_seen"))


def place_drone_stations(spark: SparkSession, tables_dir: str, k: int | None = None, seeds: int = 3) -> DataFrame:
    """Positions for ``k`` stations (by default one per drone) close to where tickets were written.

    Stations are the means of clusters with the least squared distances; the best of
    several starts is taken.  With fewer positions than stations each gets one."""
    k = k or drones(spark, tables_dir).count()
    spots = tickets(spark, tables_dir).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").groupBy(
        "latitude", "longitude").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    km = F.array(*[F.col(c) * scale for c, scale in KM_PER_DEGREE.items()])
    spots = materialize(spots.withColumn("place", array_to_vector(km)), "ticket-positions")
    if len(spots.limit(k + 1).take(k + 1)) <= k:
        return spots.select(F.row_number().over(Window.orderBy("latitude", "longitude")).alias("station"), "latitude", "longitude",
                            F.col("weight").cast("long").alias("tickets"), F.lit(0.0).alias("mean_km"))
    models = [KMeans(k=k, featuresCol="place", weightCol="weight", seed=seed, maxIter=200, tol=1e-4).fit(spots) for seed in range(seeds)]
    model = min(models, key=lambda m: m.summary.trainingCost)
    centres = [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())]
    stations = spark.createDataFrame(centres, "prediction int, north double, east double")
    held = model.transform(spots).join(F.broadcast(stations), "prediction").withColumn("km", F.sqrt(
        F.pow(F.col("latitude") * KM_PER_DEGREE["latitude"] - F.col("north"), 2) + F.pow(F.col("longitude") * KM_PER_DEGREE["longitude"] - F.col("east"), 2)))
    return held.groupBy("prediction", "north", "east").agg(F.sum("weight").alias("tickets"), F.sum(F.col("km") * F.col("weight")).alias("km")).select(
        (F.col("prediction") + 1).alias("station"), (F.col("north") / KM_PER_DEGREE["latitude"]).alias("latitude"),
        (F.col("east") / KM_PER_DEGREE["longitude"]).alias("longitude"), F.col("tickets").cast("long").alias("tickets"), (F.col("km") / F.col("tickets")).alias("mean_km"))
