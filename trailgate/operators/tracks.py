"""Movements of animals, from their fixes, and tracks, from their movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailgate.functions.geometry import segment_point
from trailgate.operators.components import connected_components
from trailgate.schemas import MOVEMENT_KEY
from trailgate.session import written

EARTH_RADIUS_KM = 6371.0088
_ANIMAL = ["project_id", "animal_id"]


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one time without zone to another, fractions included, whatever the session's time zone."""
    apart = end - start
    part = lambda unit: F.extract(F.lit(unit), apart)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return (minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")) / 3_600_000_000


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def usable_fixes(locations: DataFrame) -> DataFrame:
    """Visible fixes with a position on earth."""
    lon, lat = F.col("geom.lon"), F.col("geom.lat")
    return locations.where(F.col("status").isNull() & lon.between(-180, 180) & lat.between(-90, 90))


def movements_of(locations: DataFrame, period: str = "month") -> DataFrame:
    """One movement between each two usable fixes that follow each other in the life of an animal.

    Of fixes of one animal and time, the one with the lowest id counts. Animals are split into periods
    (any unit of ``date_trunc``), so that one with very many fixes is spread over tasks. Fixes are paired within
    each period in one shuffle; the last of a period is paired with the first of the next, from a small table of
    first fixes. Returns the ends of each movement with the ids of their fixes, and its duration (hours), distance (km) and
    speed.
    """
    key = [*_ANIMAL, "period"]
    fix = F.struct("fix_date", "fix_id", F.col("geom.lon").alias("lon"), F.col("geom.lat").alias("lat"))
    fixes = usable_fixes(locations).select(*_ANIMAL, F.date_trunc(period, "fix_date").cast("string").alias("period"), fix.alias("fix"))
    firsts = fixes.groupBy(*key).agg(F.min("fix").alias("first"))
    ahead = firsts.select(*key, F.lead("first").over(Window.partitionBy(*_ANIMAL).orderBy("period")).alias("ahead"))
    in_order = Window.partitionBy(*key).orderBy("fix")
    repeated = F.lag("fix.fix_date").over(in_order).eqNullSafe(F.col("fix.fix_date"))
    once = fixes.withColumn("repeated", repeated).where("NOT repeated")
    paired = once.withColumn("next", F.lead("fix").over(in_order)).join(ahead, key, "left")
    pairs = paired.select(*_ANIMAL, F.col("fix").alias("start"), F.coalesce("next", "ahead").alias("end")).where(F.col("end").isNotNull())
    duration = hours_between(F.col("start.fix_date"), F.col("end.fix_date"))
    distance = distance_km(F.col("start.lon"), F.col("start.lat"), F.col("end.lon"), F.col("end.lat"))
    of = lambda end, field, name: F.col(f"{end}.{field}").alias(f"{end}_{name}")
    return pairs.withColumns({"duration": duration, "distance": distance}).select(
        *_ANIMAL,
        *(of(end, "fix_date", "date") for end in ("start", "end")),
        *(of(end, "fix_id", "fix_id") for end in ("start", "end")),
        "duration",
        "distance",
        (F.col("distance") / F.col("duration")).alias("speed"),
        *(of(end, axis, axis) for end in ("start", "end") for axis in ("lon", "lat")),
    )


def _chained(movements: DataFrame, period: str) -> DataFrame:
    """Add ``chain``: the row_id of the first of the movements that follow each other without a gap.

    A chain ends with its period, so that an animal with very many movements is spread over tasks.
    """
    order = Window.partitionBy(*_ANIMAL, "period").orderBy("start_date", "end_date")
    follows = F.coalesce(F.lag("end_date").over(order) == F.col("start_date"), F.lit(False))
    opened = movements.withColumn("period", F.date_trunc(period, "start_date")).withColumn("opens", F.when(~follows, F.col("row_id")))
    return opened.withColumn("chain", F.last("opens", ignorenulls=True).over(order)).drop("period", "opens")


def tracks_of(published: DataFrame, period: str = "month") -> DataFrame:
    """Continuous tracks: movements of one animal that have a date in common, directly or through others.

    Movements that end after they start and have two points on earth take part; of rows with one key, the one
    with the lowest row_id. Movements are first chained in time order within each ``period``, so only chains, which are
    few, are linked by shared dates. Returns project_id, animal_id, start_date, end_date, movements (their
    number) and path: a point for each date, from the lowest row_id that has one.
    """
    ends = [segment_point("geom", n) for n in (1, 2)]
    on_earth = [e["lon"].between(-180, 180) & e["lat"].between(-90, 90) for e in ends]
    usable = published.where((F.col("end_date") > F.col("start_date")) & (F.size("geom") == 2) & on_earth[0] & on_earth[1])
    once = usable.groupBy(*MOVEMENT_KEY).agg(F.min(F.struct("row_id", "geom")).alias("of")).select(*MOVEMENT_KEY, "of.*")
    chained = _chained(once, period)
    stops = F.array(
        *(
            F.struct(F.col(date).alias("date"), F.col("geom")[n].alias("point"), F.lit(1 - n).alias("starts"))
            for n, date in enumerate(("start_date", "end_date"))
        )
    )
    dates = written(chained.select(*_ANIMAL, "row_id", "chain", F.explode(stops).alias("stop")).select(*_ANIMAL, "row_id", "chain", "stop.*"), "track_dates")
    # Chains that meet at a date are linked to the lowest of them.
    lowest = dates.groupBy(*_ANIMAL, "date").agg(F.min("chain").alias("met"), F.max("chain").alias("highest")).where("met < highest")
    links = dates.join(lowest, [*_ANIMAL, "date"]).select("chain", "met")
    roots = connected_components(links).withColumnsRenamed({"node": "chain", "root": "joined"})
    by_date = (
        dates.join(roots, "chain", "left")
        .groupBy(*_ANIMAL, F.coalesce("joined", "chain").alias("track"), "date")
        .agg(F.min(F.struct("row_id", "point"))["point"].alias("point"), F.sum("starts").alias("starts"))
    )
    path = F.transform(F.array_sort(F.collect_list(F.struct("date", "point"))), lambda stop: stop["point"])
    return by_date.groupBy(*_ANIMAL, "track").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.sum("starts").alias("movements"), path.alias("path")
    ).drop("track")
