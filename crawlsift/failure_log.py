"""Log one line per failed record or file. Lines go to the executor logs because their number is unbounded."""

import logging

from pyspark.sql import Column, DataFrame

from crawlsift.schemas import BOOLEAN
from crawlsift.workers import for_each, value_udf

LOGGER_NAME = "crawlsift.failures"


def write(line: str) -> None:
    logging.getLogger(LOGGER_NAME).error(line)


def log_rows(failures_df: DataFrame, line: Column) -> None:
    for_each(failures_df.select(line), write)


def log_if_not_null(line: Column) -> Column:
    """Return whether `line` is non-null, logging it as a side effect of evaluation to avoid an extra pass."""

    def log(text: str) -> bool:
        write(text)
        return True

    return value_udf(log, BOOLEAN)(line).isNotNull()
