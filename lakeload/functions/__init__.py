"""Column expressions: decoding, calendar keys and flag tests.

All return ``pyspark.sql.Column`` objects built from built-in functions, so they
stay inside whole-stage code generation.
"""

from lakeload.functions.decode import case_when, company, decode
from lakeload.functions.flags import flag_is_yes
from lakeload.functions.time import (
    file_month,
    month_key,
    truncate_timestamp,
    with_year_month,
)

__all__ = [
    "case_when",
    "company",
    "decode",
    "file_month",
    "flag_is_yes",
    "month_key",
    "truncate_timestamp",
    "with_year_month",
]
