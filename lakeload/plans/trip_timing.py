"""Reports on when trips happen: how long riders wait, how many trips run at once.

Both need exact order statistics within groups that can be very large (one
company makes most trips). Rows are therefore counted per distinct time or
wait first, with partial counts before the shuffle, and only those counts are
put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeload.functions.decode import company
from lakeload.functions.time import seconds_between
from lakeload.plans.reports import COMPANY_SQL, TRIPS_CTE_SQL
from lakeload.plans.tables import read_table, trip_rows

PICKUP_WAITS_BY_ZONE_SQL = f"""{TRIPS_CTE_SQL},
w AS (SELECT {COMPANY_SQL} AS company, PULocationID,
             date_diff('microsecond', request_datetime, pickup_datetime) / 1e6 AS wait
      FROM trips WHERE pickup_datetime >= request_datetime),
g AS (SELECT company, PULocationID, count(*) AS trips, avg(wait) AS mean_wait_s,
             quantile_disc(wait, 0.5) AS median_wait_s, quantile_disc(wait, 0.9) AS p90_wait_s
      FROM w GROUP BY 1, 2)
SELECT company, PULocationID, Zone AS zone, trips, mean_wait_s, median_wait_s, p90_wait_s
FROM g LEFT JOIN taxi_zones ON PULocationID = LocationID"""


def pickup_waits_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from request to pickup per company and pickup zone: mean, median and 90th percentile.

    Trips without either time, or picked up before the request, are left out.
    Both percentiles are waits that occur: the smallest that at least this share
    of the group's waits does not exceed.
    """
    group = ["company", "PULocationID"]
    waits = (trip_rows(spark, data_dir).filter("pickup_datetime >= request_datetime")
             .groupBy(company().alias("company"), "PULocationID", seconds_between("request_datetime", "pickup_datetime").alias("wait"))
             .agg(F.count("*").alias("n")))
    so_far = F.sum("n").over(W.partitionBy(group).orderBy("wait"))
    ranked = waits.withColumn("so_far", so_far).withColumn("trips", F.sum("n").over(W.partitionBy(group)))

    def reached(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("trips"), F.col("wait")))

    per_zone = ranked.groupBy(group).agg(
        F.sum("n").alias("trips"), (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("mean_wait_s"),
        reached(50).alias("median_wait_s"), reached(90).alias("p90_wait_s"))
    zones = read_table(spark, data_dir, "taxi_zones").select("LocationID", F.col("Zone").alias("zone"))
    return (per_zone.join(zones, per_zone.PULocationID == zones.LocationID, "left")
            .select(*group, "zone", "trips", "mean_wait_s", "median_wait_s", "p90_wait_s"))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""{TRIPS_CTE_SQL},
t AS (SELECT {COMPANY_SQL} AS company, pickup_datetime, dropoff_datetime
      FROM trips WHERE dropoff_datetime > pickup_datetime),
e AS (SELECT company, moment, sum(begun) AS begun, sum(change) AS change FROM (
        SELECT company, pickup_datetime AS moment, 1 AS begun, 1 AS change FROM t
        UNION ALL SELECT company, dropoff_datetime, 0, -1 FROM t) GROUP BY 1, 2),
r AS (SELECT company, moment, begun, sum(change) OVER (PARTITION BY company ORDER BY moment) AS running FROM e)
SELECT company, CAST(moment AS DATE) AS day, CAST(sum(begun) AS BIGINT) AS trips, CAST(max(running) AS BIGINT) AS peak,
       arg_min(moment, (-running, moment)) AS peak_at
FROM r WHERE begun > 0 GROUP BY 1, 2"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and day, the most trips under way at once and when that was first reached.

    A trip is under way from its pickup, included, to its later dropoff,
    excluded. Each day's running count starts at zero, so that days are worked
    on side by side; the trips carried over from earlier days are added to the
    day's peak afterwards, from one row for each company and day.
    """
    trips = trip_rows(spark, data_dir).filter("dropoff_datetime > pickup_datetime").select(
        company().alias("company"), F.explode(F.array(
            F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("begun"), F.lit(1).alias("change")),
            F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("begun"), F.lit(-1).alias("change")))).alias("e"))
    times = (trips.groupBy("company", F.col("e.at").alias("at")).agg(F.sum("e.begun").alias("begun"), F.sum("e.change").alias("change"))
             .withColumn("day", F.col("at").cast("date")))
    running = times.withColumn("running", F.sum("change").over(W.partitionBy("company", "day").orderBy("at")))
    first_peak = F.min(F.when(F.col("begun") > 0, F.struct((-F.col("running")).alias("below"), "at")))
    days = running.groupBy("company", "day").agg(F.sum("begun").alias("trips"), F.sum("change").alias("change"), first_peak.alias("first"))
    earlier = W.partitionBy("company").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    return (days.withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0))).filter("trips > 0")
            .select("company", "day", "trips", (F.col("carried") - F.col("first.below")).alias("peak"), F.col("first.at").alias("peak_at")))
