"""Reports that compare trips with what came before: days that stand out, and columns whose values shift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeload import trips
from lakeload.functions.decode import company
from lakeload.plans.reports import COMPANY_SQL, TRIPS_CTE_SQL
from lakeload.plans.tables import trip_rows

FIRST_DAY, LAST_DAY = "2019-02-01", "2025-01-31"
WEEKS = 8

DAILY_TRIPS_VS_USUAL_SQL = f"""{TRIPS_CTE_SQL},
days AS (SELECT CAST(DATE '{FIRST_DAY}' + INTERVAL (i) DAY AS DATE) AS day FROM range(date_diff('day', DATE '{FIRST_DAY}', DATE '{LAST_DAY}') + 1) r(i)),
companies AS (SELECT unnest(['Juno', 'Uber', 'Via', 'Lyft', 'Unknown']) AS company),
c AS (SELECT {COMPANY_SQL} AS company, CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM trips GROUP BY 1, 2),
g AS (SELECT company, day, coalesce(n, 0) AS trips FROM companies CROSS JOIN days LEFT JOIN c USING (company, day)),
u AS (SELECT g.company, g.day, g.trips, median(b.trips) AS m, count(b.trips) AS weeks FROM g LEFT JOIN g b
      ON b.company = g.company AND b.day < g.day AND b.day >= g.day - 56 AND date_diff('day', b.day, g.day) % 7 = 0 GROUP BY 1, 2, 3)
SELECT company, day, trips, CASE WHEN weeks = 8 THEN CAST(m AS DOUBLE) END AS usual_trips,
       CASE WHEN weeks = 8 AND m > 0 THEN trips / m END AS ratio FROM u"""


def daily_trips_vs_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per company and day, beside the median of the same weekday in the eight weeks before.

    Days without trips are included, so lost data shows as a ratio of 0. Rows are
    counted per company and day first; all that follows handles a few thousand.
    """
    pickup_day = F.col(trips.PICKUP_COLUMN).cast("date")
    counts = trip_rows(spark, data_dir).groupBy(company().alias("company"), pickup_day.alias("day")).agg(F.count("*").alias("n"))
    names = F.array(*map(F.lit, [*trips.LICENSE_COMPANIES.values(), trips.UNKNOWN_COMPANY]))
    span = F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    days = spark.range(1).select(F.explode(names).alias("company"), span.alias("span")).select("company", F.explode("span").alias("day"))
    same_weekday = W.partitionBy("company", F.weekday("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    rows = (days.join(counts, ["company", "day"], "left").select("company", "day", F.coalesce("n", F.lit(0)).alias("trips"))
            .withColumn("before", F.sort_array(F.collect_list("trips").over(same_weekday))))
    middle = (F.col("before")[WEEKS // 2 - 1] + F.col("before")[WEEKS // 2]) / 2
    rows = rows.select("company", "day", "trips", F.when(F.size("before") == WEEKS, middle).alias("usual_trips"))
    return rows.withColumn("ratio", F.when(F.col("usual_trips") > 0, F.col("trips") / F.col("usual_trips")))


COMPARED_COLUMNS = ["trip_miles", "trip_time", *trips.AMOUNT_COLUMNS]

VALUE_DRIFT_BY_FILE_SQL = f"""{TRIPS_CTE_SQL},
v AS ({' UNION ALL '.join(f"SELECT source_file, '{c}' AS column_name, CAST({c} AS DOUBLE) + 0.0 AS x FROM trips" for c in COMPARED_COLUMNS)}),
k AS (SELECT source_file, column_name, x, count(*) AS c FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY 1, 2, 3),
f AS (SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS prev_file FROM (SELECT DISTINCT source_file FROM trips)),
p AS (SELECT source_file, prev_file, column_name FROM f, (SELECT DISTINCT column_name FROM v) WHERE prev_file IS NOT NULL),
b AS (SELECT p.source_file, p.column_name, k.x, k.c AS a, 0 AS b FROM p JOIN k ON k.source_file = p.source_file AND k.column_name = p.column_name
      UNION ALL SELECT p.source_file, p.column_name, k.x, 0, k.c FROM p JOIN k ON k.source_file = p.prev_file AND k.column_name = p.column_name),
s AS (SELECT source_file, column_name, x, sum(a) AS a, sum(b) AS b FROM b GROUP BY 1, 2, 3),
t AS (SELECT source_file, column_name, sum(a) AS n, sum(b) AS m FROM s GROUP BY 1, 2),
d AS (SELECT s.source_file, s.column_name, abs(sum(a) OVER w / nullif(n, 0) - sum(b) OVER w / nullif(m, 0)) AS d
      FROM s JOIN t ON s.source_file = t.source_file AND s.column_name = t.column_name WINDOW w AS (PARTITION BY s.source_file, s.column_name ORDER BY x))
SELECT p.source_file, p.column_name, p.prev_file, CAST(coalesce(any_value(n), 0) AS BIGINT) AS n, CAST(coalesce(any_value(m), 0) AS BIGINT) AS prev_n, max(d) AS drift
FROM p LEFT JOIN t ON t.source_file = p.source_file AND t.column_name = p.column_name
LEFT JOIN d ON d.source_file = p.source_file AND d.column_name = p.column_name GROUP BY 1, 2, 3"""


def value_drift(rows: DataFrame, columns: list[str], file_col: str = trips.SOURCE_FILE_COLUMN) -> DataFrame:
    """How far the values of each column have shifted from one file to the next, by name.

    ``drift`` is the largest difference between the two files' shares of values up
    to some number (the Kolmogorov-Smirnov statistic): 0 for equal distributions,
    1 for values that don't overlap, NULL if either file has none. It is exact and
    doesn't depend on the column's unit. NULL and NaN don't count.

    Equal values are counted before anything is sorted, so the running sums go
    over distinct values of one column in two files, never over rows.
    """
    def value(c: str) -> Column:
        return F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("x"))

    counts = (rows.select(F.col(file_col).alias("file"), F.inline(F.array(*map(value, columns)))).groupBy("file", "column_name", "x").agg(F.count("x").alias("n")))
    names = rows.select(F.col(file_col).alias("file")).distinct()  # one row for each file
    order = W.orderBy("file")
    pairs = names.select("file", F.lag("file").over(order).alias("prev_file"), F.lead("file").over(order).alias("next_file"))
    both = counts.join(pairs, "file")
    sides = [both.filter("prev_file is not null").select("file", "prev_file", "column_name", "x", "n", F.lit(0).alias("m")),
             both.filter("next_file is not null").select(F.col("next_file").alias("file"), F.col("file").alias("prev_file"), "column_name", "x", F.lit(0).alias("n"), F.col("n").alias("m"))]
    met = reduce(DataFrame.union, sides).groupBy("file", "prev_file", "column_name", "x").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    whole = W.partitionBy("file", "column_name")
    so_far = whole.orderBy("x")

    def share(c: str) -> Column:
        total = F.sum(c).over(whole)
        return F.when(total > 0, F.sum(c).over(so_far) / total)

    return (met.withColumn("apart", F.abs(share("n") - share("m"))).groupBy(F.col("file").alias(file_col), "column_name", "prev_file")
            .agg(F.sum("n").alias("n"), F.sum("m").alias("prev_n"), F.max("apart").alias("drift")))


def value_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each monthly file and numeric trip column, the shift of its values since the file before."""
    return value_drift(trip_rows(spark, data_dir), COMPARED_COLUMNS)
