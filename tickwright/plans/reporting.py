"""Report job findings through log warnings and Parquet reports."""

import logging
from itertools import batched

from pyspark.sql import Column, DataFrame

from tickwright.functions.clock import now
from tickwright.sources.scratch import write_parquet

NAMES_PER_LINE = 100

log = logging.getLogger(__name__)


def report_findings(
    findings: DataFrame, description: str, label: Column, reports_dir: str | None = None
) -> int:
    """Report all findings and return their count.

    If `reports_dir` is set, write the findings as Parquet to a new subfolder and include its path in the warning.
    Otherwise, list every finding by `label` in the warnings themselves.
    """
    if reports_dir:
        path = f"{reports_dir}/{now():%Y%m%dT%H%M%S%f}"
        write_parquet(findings, path)
        if (
            count := findings.sparkSession.read.schema(findings.schema)
            .parquet(path)
            .count()
        ):
            log.warning("%s: %d, listed in %s", description, count, path)
        return count
    count = 0
    for batch in batched(
        findings.select(label.alias("label")).orderBy("label").toLocalIterator(),
        NAMES_PER_LINE,
    ):
        log.warning(
            "%s%s: %d (%s)",
            "further " * bool(count),
            description,
            len(batch),
            ", ".join(row.label for row in batch),
        )
        count += len(batch)
    return count
