"""Trip reports over the loaded trip tables.

Each report takes the session and a data folder, reads ``fhv_trips`` and
``fhv_trips_legacy`` unified by name (see :func:`lakeload.plans.tables.trip_rows`)
and returns a DataFrame. Aggregations are partial-then-final, so the hot
dispatching base or company is combined before any shuffle; lookups against
the fixed-size zone table are broadcast after a size check, or pre-aggregated
so that only per-zone counts meet the lookup.

Each report has a DuckDB statement beside it, stating the same result over
the same tables for tests (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload import trips
from lakeload.functions.decode import company
from lakeload.functions.flags import flag_is_yes
from lakeload.functions.time import file_month, month_key
from lakeload.operators import sinks
from lakeload.operators.aggregate import group_count
from lakeload.plans.etl import decode_trips
from lakeload.plans.tables import read_table, trip_rows
from lakeload.session import work_folder

# DuckDB: both trip layouts unified by name, as trip_rows() reads them.
_TRIP_COLUMNS_SQL = ", ".join(
    "CAST(wav_match_flag AS VARCHAR) AS wav_match_flag" if c == "wav_match_flag"
    else f"CAST({c} AS BIGINT) AS {c}" if c in ("PULocationID", "DOLocationID")
    else c
    for c in trips.TRIP_COLUMNS
)
TRIPS_CTE_SQL = (
    "WITH trips AS ("
    f"SELECT {_TRIP_COLUMNS_SQL}, source_file FROM fhv_trips UNION ALL "
    f"SELECT {_TRIP_COLUMNS_SQL.replace('airport_fee', 'CAST(NULL AS DOUBLE) AS airport_fee', 1)}, "
    "source_file FROM fhv_trips_legacy)"
)
# DuckDB: the license decode.
COMPANY_SQL = (
    "CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' "
    "WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE 'Unknown' END"
)


def _company() -> F.Column:
    return company(trips.LICENSE_COLUMN).alias("company")


def _pickup():
    return F.col(trips.PICKUP_COLUMN)


COMPANY_TRIP_COUNTS_SQL = f"""{TRIPS_CTE_SQL}
SELECT {COMPANY_SQL} AS company, count(*) AS trips FROM trips GROUP BY 1 ORDER BY trips DESC"""


def company_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per company: load the decoded trips, read them back, group by company."""
    target = work_folder(spark, "decoded-trips")
    decoded = decode_trips(trip_rows(spark, data_dir).drop(trips.SOURCE_FILE_COLUMN))
    sinks.write(decoded, target, mode="overwrite")
    loaded = spark.read.parquet(target)
    return group_count(
        loaded.select(F.col(trips.LICENSE_COLUMN).alias("company")), "company",
        name="trips", ordered=True,
    )


TRIPS_PER_COMPANY_MONTH_SQL = f"""{TRIPS_CTE_SQL}
SELECT {COMPANY_SQL} AS company, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS trips
FROM trips GROUP BY 1, 2, 3"""


def trips_per_company_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per company per pickup year and month (NULL pickups their own group)."""
    t = trip_rows(spark, data_dir)
    return t.groupBy(_company(), F.year(_pickup()).alias("year"),
                     F.month(_pickup()).alias("month")).agg(F.count(F.lit(1)).alias("trips"))


COMPANY_FARE_TOTALS_SQL = f"""{TRIPS_CTE_SQL}
SELECT {COMPANY_SQL} AS company, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       count(*) AS trips, sum(base_passenger_fare) AS fare_sum, sum(tips) AS tips_sum,
       sum(tolls) AS tolls_sum, sum(driver_pay) AS driver_pay_sum
FROM trips GROUP BY 1, 2"""


def company_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fare, tip, toll and driver pay totals per company."""
    t = trip_rows(spark, data_dir)
    return t.groupBy(_company(), month_key(_pickup()).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("fare_sum"),
        F.sum("tips").alias("tips_sum"),
        F.sum("tolls").alias("tolls_sum"),
        F.sum("driver_pay").alias("driver_pay_sum"),
    )


BASE_COUNTS_TOP20_SQL = f"""{TRIPS_CTE_SQL}
SELECT dispatching_base_num, count(*) AS trips FROM trips GROUP BY 1
ORDER BY trips DESC, dispatching_base_num NULLS LAST LIMIT 20"""


def base_counts_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty dispatching bases with the most trips (raw codes, NULL a group)."""
    t = trip_rows(spark, data_dir)
    return group_count(t, "dispatching_base_num", name="trips", limit=20)


BOROUGH_PICKUP_COUNTS_SQL = f"""{TRIPS_CTE_SQL}
SELECT z.Borough AS borough, count(*) AS trips
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1"""


def borough_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough; unknown or NULL zones give a NULL borough.

    Trips are first counted per pickup zone (map-side combined), so only
    per-zone counts meet the zone table.
    """
    per_zone = trip_rows(spark, data_dir).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"))
    zones = read_table(spark, data_dir, "taxi_zones").select("LocationID", "Borough")
    joined = per_zone.join(zones, per_zone["PULocationID"] == zones["LocationID"], "left")
    return joined.groupBy(F.col("Borough").alias("borough")).agg(
        F.sum("trips").cast("bigint").alias("trips"))


ZONE_PAIR_TOP20_SQL = f"""{TRIPS_CTE_SQL}
SELECT PULocationID, DOLocationID, count(*) AS trips FROM trips GROUP BY 1, 2
ORDER BY trips DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 20"""


def zone_pair_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pickup-to-dropoff zone pairs with the most trips."""
    t = trip_rows(spark, data_dir)
    return group_count(t, "PULocationID", "DOLocationID", name="trips", limit=20)


HOURLY_DEMAND_SQL = f"""{TRIPS_CTE_SQL}
SELECT {COMPANY_SQL} AS company, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per company by hour of day of pickup (NULL pickups left out)."""
    t = trip_rows(spark, data_dir).filter(_pickup().isNotNull())
    return t.groupBy(_company(), F.hour(_pickup()).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))


_YES_SQL = "coalesce(upper(trim({c})) IN ({v}), false)"

WAV_FULFILMENT_SQL = f"""{TRIPS_CTE_SQL}
SELECT regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS file_month,
       count(*) FILTER (WHERE {_YES_SQL.format(c='wav_request_flag', v="'Y'")}) AS requests,
       count(*) FILTER (WHERE {_YES_SQL.format(c='wav_request_flag', v="'Y'")}
                          AND {_YES_SQL.format(c='wav_match_flag', v="'Y', '1'")}) AS matched,
       CAST(matched AS DOUBLE) / nullif(requests, 0) AS rate
FROM trips GROUP BY 1"""


def wav_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, wheelchair-accessible requests and how many were matched."""
    t = trip_rows(spark, data_dir)
    req = flag_is_yes("wav_request_flag")
    match = flag_is_yes("wav_match_flag", also=("1",))
    out = t.groupBy(file_month(trips.SOURCE_FILE_COLUMN).alias("file_month")).agg(
        F.count_if(req).alias("requests"), F.count_if(req & match).alias("matched"))
    return out.withColumn(
        "rate", F.when(F.col("requests") > 0, F.col("matched") / F.col("requests")))


SHARED_MATCH_RATE_SQL = f"""{TRIPS_CTE_SQL}
SELECT {COMPANY_SQL} AS company,
       regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS file_month,
       count(*) FILTER (WHERE {_YES_SQL.format(c='shared_request_flag', v="'Y'")}) AS requests,
       count(*) FILTER (WHERE {_YES_SQL.format(c='shared_request_flag', v="'Y'")}
                          AND {_YES_SQL.format(c='shared_match_flag', v="'Y'")}) AS matched,
       CAST(matched AS DOUBLE) / nullif(requests, 0) AS rate
FROM trips GROUP BY 1, 2"""


def shared_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and monthly file, shared-ride requests matched with another rider."""
    t = trip_rows(spark, data_dir)
    req = flag_is_yes("shared_request_flag")
    match = flag_is_yes("shared_match_flag")
    out = t.groupBy(_company(), file_month(trips.SOURCE_FILE_COLUMN).alias("file_month")).agg(
        F.count_if(req).alias("requests"), F.count_if(req & match).alias("matched"))
    return out.withColumn(
        "rate", F.when(F.col("requests") > 0, F.col("matched") / F.col("requests")))


MONTHLY_GROWTH_SQL = f"""{TRIPS_CTE_SQL},
m AS (SELECT {COMPANY_SQL} AS company, date_trunc('month', pickup_datetime) AS m, count(*) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.company, strftime(a.m, '%Y-%m') AS pickup_month, a.trips, b.trips AS prev_trips,
       CAST(a.trips AS DOUBLE) / b.trips - 1 AS growth
FROM m a LEFT JOIN m b ON a.company = b.company AND b.m = a.m - INTERVAL 1 MONTH"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in trips per company (previous calendar month)."""
    t = trip_rows(spark, data_dir).filter(_pickup().isNotNull())
    monthly = t.groupBy(_company(), F.trunc(_pickup().cast("date"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("trips"))
    months = Window.partitionBy("company").orderBy("m")
    before = F.add_months(F.col("m"), -1)
    joined = monthly.withColumn("prev_trips", F.when(F.lag("m").over(months) == before, F.lag("trips").over(months)))
    return joined.select(
        "company",
        F.date_format("m", "yyyy-MM").alias("pickup_month"),
        "trips",
        "prev_trips",
        (F.col("trips") / F.col("prev_trips") - 1).alias("growth"),
    )


BUSIEST_DAY_PER_MONTH_SQL = f"""{TRIPS_CTE_SQL},
d AS (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS trips FROM trips
      WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pickup_month, day, trips, month_trips FROM (
  SELECT strftime(day, '%Y-%m') AS pickup_month, day, trips,
         sum(trips) OVER (PARTITION BY strftime(day, '%Y-%m')) AS month_trips,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m') ORDER BY trips DESC, day) AS rn
  FROM d) WHERE rn = 1"""


def busiest_day_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup month, the day with the most trips (earliest on a tie)."""
    t = trip_rows(spark, data_dir).filter(_pickup().isNotNull())
    daily = t.groupBy(_pickup().cast("date").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    daily = daily.withColumn("pickup_month", F.date_format("day", "yyyy-MM"))
    w = Window.partitionBy("pickup_month")
    ranked = daily.withColumn("month_trips", F.sum("trips").over(w)).withColumn(
        "rn", F.row_number().over(w.orderBy(F.desc("trips"), F.asc("day"))))
    return ranked.filter("rn = 1").select("pickup_month", "day", "trips",
                                          F.col("month_trips").cast("bigint").alias("month_trips"))


DRIVER_PAY_SHARE_SQL = f"""{TRIPS_CTE_SQL}
SELECT {COMPANY_SQL} AS company, CAST(year(pickup_datetime) AS INTEGER) AS year, count(*) AS trips,
       sum(driver_pay) / sum(base_passenger_fare) AS share
FROM trips WHERE pickup_datetime IS NOT NULL AND driver_pay IS NOT NULL AND base_passenger_fare > 0
GROUP BY 1, 2"""


def driver_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of passenger fares paid out to drivers, per company and pickup year."""
    t = trip_rows(spark, data_dir).filter(
        _pickup().isNotNull() & F.col("driver_pay").isNotNull() & (F.col("base_passenger_fare") > 0))
    return t.groupBy(_company(), F.year(_pickup()).alias("year")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("driver_pay") / F.sum("base_passenger_fare")).alias("share"),
    )


AIRPORT_TRIP_FEES_SQL = f"""{TRIPS_CTE_SQL},
a AS (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
t AS (SELECT source_file, airport_fee,
             (PULocationID IN (SELECT LocationID FROM a) OR DOLocationID IN (SELECT LocationID FROM a)) AS is_airport
      FROM trips)
SELECT regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS file_month, count(*) AS trips,
       count(*) FILTER (WHERE coalesce(is_airport, false)) AS airport_trips,
       sum(airport_fee) FILTER (WHERE coalesce(is_airport, false)) AS fee_sum
FROM t GROUP BY 1"""


def airport_trip_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, trips touching an airport zone and the airport fees they carry."""
    t = trip_rows(spark, data_dir)
    airports = (read_table(spark, data_dir, "taxi_zones")
                .filter(F.col("service_zone") == "Airports").select("LocationID").distinct())
    pu = airports.select(F.col("LocationID").alias("pu_airport"))
    do = airports.select(F.col("LocationID").alias("do_airport"))
    flagged = (t.join(pu, t["PULocationID"] == pu["pu_airport"], "left")
               .join(do, t["DOLocationID"] == do["do_airport"], "left"))
    is_airport = F.col("pu_airport").isNotNull() | F.col("do_airport").isNotNull()
    return flagged.groupBy(file_month(trips.SOURCE_FILE_COLUMN).alias("file_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_airport).alias("airport_trips"),
        F.sum(F.when(is_airport, F.col("airport_fee"))).alias("fee_sum"),
    )


def approx_distinct_bases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dispatching bases per pickup month (HyperLogLog++, 1% rsd)."""
    t = trip_rows(spark, data_dir).filter(_pickup().isNotNull())
    return t.groupBy(month_key(_pickup()).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dispatching_base_num", rsd=0.01).alias("bases"),
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per company.

    Mergeable quantile summaries with accuracy 10,000: rank error at most
    n/10,000 per company, combined partially before the shuffle.
    """
    t = trip_rows(spark, data_dir)
    q = F.percentile_approx("base_passenger_fare", [0.5, 0.9, 0.99], 10000)
    out = t.groupBy(_company()).agg(F.count("base_passenger_fare").alias("n"), q.alias("q"))
    return out.filter(F.col("n") > 0).select(
        "company", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_top_bases(spark: SparkSession, data_dir: str, support: float = 0.02,
                     error: float = 0.001) -> DataFrame:
    """Bases carrying at least ``support`` of all trips, counted approximately in one pass.

    At most ``1 / (support - error)`` bases can pass, so as many are asked for.
    Tracking ten times ``1 / error`` values keeps the estimates within ``error``
    of all rows.
    """
    most, tracked = int(1 / (support - error)) + 2, int(10 / error)
    top = trip_rows(spark, data_dir).agg(
        F.expr(f"approx_top_k(dispatching_base_num, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t"))
            .filter(F.col("t.item").isNotNull() & (F.col("t.count") >= (support - error) * F.col("n")))
            .select(F.col("t.item").alias("dispatching_base_num"), F.col("t.count").alias("trips")))
