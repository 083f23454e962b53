"""The normalized CSV exchanged between report ingest and staging.

An export is first written to a hidden folder beside the target folder.  Once
it is complete it takes the target's place, and the earlier export moves to
another hidden folder.  A reader never sees files of two exports together, and
an export that fails part-way is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlake.operators import versions
from profitlake.schemas import CSV_LINE

CSV_COLUMNS = [f.name for f in CSV_LINE.fields]
# Header row, RFC 4180 quoting (a quote inside a field is doubled), ISO dates,
# NULL as an empty field, values written exactly as they are.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_normalized_csv(sales: DataFrame, path: str) -> None:
    """Write the 13-column normalized lines as the new content of ``path``."""
    path = path.rstrip("/")
    name = path.rpartition("/")[2]
    new = f"{path.removesuffix(name)}_{name}-new-{versions.new_run_id()}"
    sales.select(*CSV_COLUMNS).write.options(**CSV_OPTIONS).csv(new)
    versions.replace_folder(sales.sparkSession, new, path)


def read_normalized_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the normalized CSV export at ``path`` with the staging line schema."""
    return (spark.read.schema(CSV_LINE).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").csv(path))
