"""The for-hire trip record: its columns, declared types and license mapping.

Everything trip-specific lives here so that the operators stay generic: they
take column names, mappings and schemas as arguments, and the jobs in
``lakeload.plans`` pass these presets.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Company behind each high-volume license code. Any other value, including
# NULL, the empty string, lower case or trailing spaces, decodes to UNKNOWN.
LICENSE_COMPANIES = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}
UNKNOWN_COMPANY = "Unknown"

LICENSE_COLUMN = "hvfhs_license_num"
PICKUP_COLUMN = "pickup_datetime"
SOURCE_FILE_COLUMN = "source_file"

# The 24 trip columns in file order.
TRIP_COLUMNS = [
    "hvfhs_license_num",
    "dispatching_base_num",
    "originating_base_num",
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
]

_STRING = T.StringType()
_TS = T.TimestampNTZType()
_AMOUNTS = [
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
]
_TIMES = ["request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"]


def _schema(zone_type: T.DataType, real_type: T.DataType) -> T.StructType:
    types = {}
    for name in TRIP_COLUMNS:
        if name in _TIMES:
            types[name] = _TS
        elif name in ("PULocationID", "DOLocationID"):
            types[name] = zone_type
        elif name == "trip_time":
            types[name] = T.LongType()
        elif name == "trip_miles" or name in _AMOUNTS:
            types[name] = real_type
        else:
            types[name] = _STRING
    return T.StructType([T.StructField(n, types[n], True) for n in TRIP_COLUMNS])


# The declared target schema of the typed loads: 32-bit zone ids and floats,
# timestamps kept to milliseconds (see DECLARED_TIMESTAMP_DIGITS).
DECLARED_TRIP_SCHEMA = _schema(T.IntegerType(), T.FloatType())
DECLARED_TIMESTAMP_DIGITS = 3

# What a union-by-name scan of the monthly files yields: zone ids widen to
# bigint, the integer/string wav_match_flag drift resolves to string.
UNIFIED_TRIP_SCHEMA = _schema(T.LongType(), T.DoubleType())

AMOUNT_COLUMNS = list(_AMOUNTS)
TIMESTAMP_COLUMNS = list(_TIMES)
FLAG_COLUMNS = [
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
]

# Monthly file naming and the published span of the high-volume series.
MONTHLY_FILE_TEMPLATE = "fhvhv_tripdata_{month}.parquet"
MONTHLY_FILE_GLOB = "fhvhv_tripdata_*.parquet"
MONTHLY_RANGE_PATTERN = "fhvhv_tripdata_20{19..25}-{01..12}.parquet"
FIRST_MONTH = "2019-02"
LAST_MONTH = "2025-01"
PUBLISHED_MONTHS = 72
