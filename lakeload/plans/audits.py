"""Data checks on trip rows: anomalies, repeats, late rows, nulls, durations.

Every check is one pass over the unified trip rows with partial aggregation
per monthly file or code, so a monthly file or code holding a large share of
rows is combined before the shuffle. ``validate_trips`` also routes every
row, in one write, either to the load target or to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import trips
from lakeload.functions.decode import case_when
from lakeload.functions.time import file_month, month_key, seconds_between
from lakeload.operators import sinks
from lakeload.plans.reports import TRIPS_CTE_SQL
from lakeload.plans.tables import read_table, trip_rows
from lakeload.sources import fs
from lakeload.session import work_folder

_SRC = trips.SOURCE_FILE_COLUMN
_MONTH_SQL = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"

LICENSE_CODE_ANOMALIES_SQL = f"""{TRIPS_CTE_SQL}
SELECT hvfhs_license_num, count(*) AS rows, count(DISTINCT source_file) AS files FROM trips
WHERE hvfhs_license_num IS NULL OR hvfhs_license_num NOT IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
GROUP BY 1"""


def license_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw license codes outside the known mapping, with trips and files carrying them."""
    t = trip_rows(spark, data_dir)
    code = F.col(trips.LICENSE_COLUMN)
    unknown = t.filter(code.isNull() | ~code.isin(*trips.LICENSE_COMPANIES))
    return unknown.groupBy(trips.LICENSE_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(_SRC).alias("files"))


DEDUPE_TRIPS_SQL = f"""{TRIPS_CTE_SQL}
SELECT DISTINCT * FROM trips"""


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct trip row (all columns and ``source_file``; NULLs equal).

    Planned as a hash aggregate on all columns with a map-side partial step,
    so even a row repeated millions of times is collapsed before the shuffle.
    """
    return trip_rows(spark, data_dir).dropDuplicates()


LATE_ROWS_BY_FILE_SQL = f"""{TRIPS_CTE_SQL}
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE strftime(pickup_datetime, '%Y-%m') <> {_MONTH_SQL}) AS other_month,
       min(pickup_datetime) AS earliest_pickup, max(pickup_datetime) AS latest_pickup
FROM trips GROUP BY 1"""


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows picked up outside the file's month or with no pickup."""
    t = trip_rows(spark, data_dir)
    pickup = F.col(trips.PICKUP_COLUMN)
    return t.groupBy(_SRC).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup.isNull()).alias("null_pickup"),
        F.count_if(month_key(pickup) != file_month(_SRC)).alias("other_month"),
        F.min(pickup).alias("earliest_pickup"),
        F.max(pickup).alias("latest_pickup"),
    )


COLUMN_NULL_PROFILE_SQL = f"""{TRIPS_CTE_SQL}
SELECT source_file, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls FROM (
  SELECT source_file, column_name, v FROM (SELECT source_file, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in trips.TRIP_COLUMNS)} FROM trips)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(trips.TRIP_COLUMNS)})))
GROUP BY 1, 2"""


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each of the 24 trip columns in each monthly file.

    One aggregation computes all 24 counts per file; the small result is
    then unpivoted to one row per (file, column).
    """
    t = trip_rows(spark, data_dir)
    cols = trips.TRIP_COLUMNS
    wide = t.groupBy(_SRC).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(_SRC, f"stack({len(cols)}, {stack}) AS (column_name, nulls)", "rows") \
        .select(_SRC, "column_name", "rows", "nulls")


TRIP_TIME_CONSISTENCY_SQL = f"""{TRIPS_CTE_SQL}
SELECT source_file,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_time IS NOT NULL) AS checked,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_time IS NOT NULL
                          AND abs(trip_time - date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6) > 60) AS mismatched
FROM trips GROUP BY 1"""


def trip_time_consistency(spark: SparkSession, data_dir: str, tolerance_s: float = 60.0) -> DataFrame:
    """Per monthly file, trips whose duration disagrees with pickup and dropoff by > 60 s."""
    t = trip_rows(spark, data_dir)
    pu, do, tt = F.col(trips.PICKUP_COLUMN), F.col("dropoff_datetime"), F.col("trip_time")
    checked = pu.isNotNull() & do.isNotNull() & tt.isNotNull()
    off = F.abs(tt.cast("double") - seconds_between(pu, do)) > tolerance_s
    return t.groupBy(_SRC).agg(
        F.count_if(checked).alias("checked"), F.count_if(checked & off).alias("mismatched"))


REASONS = ("no_pickup", "bad_order", "unknown_zone", "negative_fare", "ok")

VALIDATE_TRIPS_SQL = f"""{TRIPS_CTE_SQL}
SELECT source_file, CASE
  WHEN pickup_datetime IS NULL THEN 'no_pickup'
  WHEN dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime THEN 'bad_order'
  WHEN PULocationID IS NULL OR DOLocationID IS NULL
    OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones)
    OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_zone'
  WHEN base_passenger_fare < 0 THEN 'negative_fare'
  ELSE 'ok' END AS reason, count(*) AS rows
FROM trips GROUP BY 1, 2"""


def classify_trips(t: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reason``: the first integrity rule a row breaks, or ``ok``."""
    ids = zones.select("LocationID").distinct()
    pu_ids = ids.select(F.col("LocationID").alias("pu_known"))
    do_ids = ids.select(F.col("LocationID").alias("do_known"))
    flagged = (t.join(pu_ids, t["PULocationID"] == pu_ids["pu_known"], "left")
               .join(do_ids, t["DOLocationID"] == do_ids["do_known"], "left"))
    pu, do = F.col(trips.PICKUP_COLUMN), F.col("dropoff_datetime")
    reason = case_when(
        [
            (pu.isNull(), "no_pickup"),
            (do.isNull() | (do < pu), "bad_order"),
            (F.col("pu_known").isNull() | F.col("do_known").isNull(), "unknown_zone"),
            (F.col("base_passenger_fare") < 0, "negative_fare"),
        ],
        "ok",
    )
    return flagged.withColumn("reason", reason).drop("pu_known", "do_known")


def validate(t: DataFrame, zones: DataFrame, target: str, quarantine: str) -> None:
    """Load valid rows into ``target``; quarantine the rest by reason.

    One write partitioned by reason, then the ``ok`` folder becomes the target
    and the others the quarantine (``quarantine/reason=<r>``), so valid plus
    quarantined equals the input and the input is read once.
    """
    spark = t.sparkSession
    staging = fs.staging_dir(target, "validate")
    sinks.write(classify_trips(t, zones), staging, mode="overwrite", partition_by=["reason"])
    old = fs.dataset_entries(spark, target) + fs.dataset_entries(spark, quarantine)
    moves = []
    for entry in fs.list_dir(spark, staging):
        if entry.is_dir and entry.name.startswith("reason="):
            folder = target if entry.name == "reason=ok" else fs.join(quarantine, entry.name)
            moves += [(f.path, fs.join(folder, f.name)) for f in fs.list_dir(spark, entry.path) if not f.is_dir]
    fs.replace(spark, target, old, moves)
    fs.delete(spark, staging)


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every trip row; rows per (source file, reason) as loaded and quarantined."""
    t = trip_rows(spark, data_dir)
    base = work_folder(spark, "validated")
    target, quarantine = fs.join(base, "valid"), fs.join(base, "quarantine")
    validate(t, read_table(spark, data_dir, "taxi_zones"), target, quarantine)
    loaded = spark.read.parquet(target).select(_SRC, F.lit("ok").alias("reason")) \
        if fs.exists(spark, target) else None
    held = spark.read.parquet(quarantine).select(_SRC, "reason") \
        if fs.exists(spark, quarantine) else None
    parts = [p for p in (loaded, held) if p is not None]
    if not parts:
        return spark.createDataFrame([], "source_file string, reason string, rows bigint")
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return both.groupBy(_SRC, "reason").agg(F.count(F.lit(1)).alias("rows"))


LATE_ARRIVALS_BY_PICKUP_MONTH_SQL = f"""{TRIPS_CTE_SQL}
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE {_MONTH_SQL} > strftime(pickup_datetime, '%Y-%m')) AS late_trips,
       count(DISTINCT CASE WHEN {_MONTH_SQL} > strftime(pickup_datetime, '%Y-%m') THEN source_file END) AS late_files
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1"""


def late_arrivals_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: trips, how many arrived in a later monthly file, and in how many files.

    Tells a load which earlier partitions a newly arrived file will touch.
    """
    t = trip_rows(spark, data_dir).filter(F.col(trips.PICKUP_COLUMN).isNotNull())
    pm = month_key(trips.PICKUP_COLUMN)
    late = file_month(_SRC) > pm
    return t.groupBy(pm.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(late).alias("late_trips"),
        F.countDistinct(F.when(late, F.col(_SRC))).alias("late_files"),
    )
