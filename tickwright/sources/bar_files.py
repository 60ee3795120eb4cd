"""Read and write minute-bar landing files as CSV with a header, JSON Lines or Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas
from tickwright.functions.clock import ISO_TIMESTAMPS
from tickwright.sources.scratch import write_parquet

# The CSV writer trims leading and trailing whitespace by default.
_LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OPTIONS = {"csv": _LOSSLESS_CSV, "json": {}, "parquet": {}}
FILE_FORMATS = list(_OPTIONS)


def write_bars(bars: DataFrame, path: str, file_format: str) -> None:
    """Write bars to a new folder, preserving microsecond timestamps, numeric precision, nulls and NaN."""
    if file_format == "parquet":
        write_parquet(bars, path)
    else:
        bars.write.format(file_format).options(
            **_OPTIONS[file_format], **ISO_TIMESTAMPS
        ).save(path)


def read_bars(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read bar files with an explicit schema in batch or streaming mode. A malformed record fails the job.

    `line_breaks` allows newlines in quoted CSV fields, but makes files unsplittable, so each is read by a single task.
    """
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(file_format)
        .schema(schemas.MINUTE_BARS)
    )
    reader = reader.option("multiLine", line_breaks and file_format == "csv")
    return reader.options(
        **_OPTIONS[file_format], timeZone="UTC", mode="FAILFAST"
    ).load(path)
