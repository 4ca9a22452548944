"""Write and read the plan as a CSV report that round-trips every value losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millplan.operators.sequence import Slicing, row_number
from millplan.sinks.ordering import get_sort_columns
from millplan.storage.filesystem import claim

REPORT_NAME = "plan_csv"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_report(plan: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder's CSV report with a materialized plan, numbered in date order, and read it back."""
    numbered = Slicing.fit(plan, [], get_sort_columns(plan)).scan(
        plan, {"row_no": row_number()}
    )
    report = numbered.select("row_no", *plan.columns)
    path = claim(plan.sparkSession, folder, REPORT_NAME)
    report.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv_report(plan.sparkSession, folder, report.schema)


def read_csv_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a folder's CSV report, parsing an unquoted empty field as null and ``""`` as an empty string."""
    # Spark reads both as null when nullValue is the empty string, so use a random sentinel instead.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.csv(f"{folder}/{REPORT_NAME}")
