"""Weather for port calls: the weather location nearest to each terminal, and the weather on arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.plans import calls as calls_plan
from berthwise.plans import vessels as vessels_plan
from berthwise.plans import weather as weather_plan
from berthwise.session import state_path
from berthwise.sources import tables

EARTH_RADIUS_KM = 6371.0
WEATHER = ["temperature", "weather", "wind_speed", "humidity"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two positions in degrees, exact for close ones too."""
    north, east = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    square = F.sin(north) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(east) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def location_positions(classified: DataFrame) -> DataFrame:
    """Newest known position of each weather location."""
    placed = classified.where(F.col("reason").isNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    newest = F.max(F.struct("requested_at", "response_id", "latitude", "longitude")).alias("newest")
    return placed.groupBy("location").agg(newest).select("location", "newest.latitude", "newest.longitude")


def nearest_locations(terminals: DataFrame, locations: DataFrame) -> DataFrame:
    """``terminal_name``, the nearest ``location`` (ties by name) and ``distance_km``; null without locations.

    A port has a handful of terminals, which meet every location; per terminal only the nearest is kept.
    """
    places = locations.select("location", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    near = F.min(F.when(F.col("location").isNotNull(), F.struct(distance.alias("distance_km"), "location"))).alias("near")
    met = terminals.join(places, F.lit(True), "left")
    return met.groupBy("terminal_name").agg(near).select("terminal_name", "near.location", "near.distance_km")


def terminal_location_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the weather location of every terminal."""
    classified = weather_plan.classify_responses(tables.weather_responses(spark, data_dir))
    found = nearest_locations(tables.terminal_positions(spark, data_dir), location_positions(classified))
    found.write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "terminal_locations"))
    return found


def weather_of_calls(calls: DataFrame, terminal_locations: DataFrame, daily: DataFrame) -> DataFrame:
    """``calls`` with ``arrival_day``, its terminal's ``location`` and the weather there on that day, or nulls."""
    located = calls.withColumn("arrival_day", F.to_date("arrived_at")).join(
        terminal_locations.select("terminal_name", "location"), "terminal_name", "left"
    )
    days = daily.select("location", F.col("request_date").alias("arrival_day"), *WEATHER)
    return located.join(days, ["location", "arrival_day"], "left")


def weather_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather on the arrival day of every current call; also stores the modelling table with it."""
    classified = weather_plan.classify_responses(tables.weather_responses(spark, data_dir))
    near = nearest_locations(tables.terminal_positions(spark, data_dir), location_positions(classified))
    calls = calls_plan.current_calls_from(spark, data_dir, ["terminal_name", "arrived_at"])
    weather = weather_of_calls(calls, near, weather_plan.daily_from(classified)).select("call_id", "arrival_day", "location", *WEATHER)
    table = vessels_plan.modelling_table_from(spark, data_dir).join(weather.select("call_id", *WEATHER), "call_id", "left")
    table.write.mode("overwrite").parquet(state_path(spark, data_dir, "exports", "modelling_table_with_weather"))
    return weather
