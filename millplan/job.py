"""The decorator and types shared by all jobs.

A job is a function that takes a Spark session and a source folder and returns a DataFrame. Jobs
that write data also take an ``output`` folder; if it is omitted, they use a scratch folder that
exists for the lifetime of the application.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from millplan.functions.quantities import cast_decimals_to_double
from millplan.session import apply_defaults

Job = Callable[..., DataFrame]


class InputError(ValueError):
    """Raised when the exports are not valid input for planning. The message describes the problem."""


def job(function: Job) -> Job:
    """Mark a function as a job, applying session defaults and casting its decimal result columns to double."""

    @wraps(function)
    def wrapper(spark: SparkSession, source: str, *args, **kwargs) -> DataFrame:
        apply_defaults(spark)
        return cast_decimals_to_double(function(spark, str(source), *args, **kwargs))

    wrapper.is_job = True
    return wrapper
