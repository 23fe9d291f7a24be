"""Reader for delimited extract files, delivered as one ``ssn=<n>`` directory per load session."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import quoted
from keyloom.sources.files import Folder, glob_escape

# UTF-8 with a header and RFC 4180 quoting. An unquoted empty field is null and "" is an empty string.
# The line ending (LF or CRLF) is detected from each file's header and normalized to LF inside quoted values.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def list_delivered_sessions(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of the sessions that have a directory under ``path``, in ascending order."""
    return sorted(
        int(name.removeprefix("ssn=")) for name in Folder(spark, path).find("ssn=*")
    )


def read_extracts(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sessions: Iterable[int],
    **dialect: str,
) -> DataFrame:
    """Read the extracts for the given sessions, with ``columns`` as strings plus ``ssn`` and ``source_file``.

    ``broken_record`` holds the raw text of malformed records with too few or too many fields. The read
    fails if a file's header does not match ``columns``. Values may contain line breaks, so the files are
    not splittable: deliver a large session as many files.
    """
    fields = [f"{quoted(name)} string" for name in (*columns, "broken_record")]
    records_df = (
        spark.read.schema(", ".join([*fields, "ssn bigint"]))
        .options(**{**CSV_DIALECT, **dialect})
        .options(
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="broken_record",
        )
        # The parser substitutes nullValue for unquoted empty fields and then converts it to null.
        # Use a random sentinel because the default, an empty string, would also turn "" into null.
        .options(nullValue=uuid4().hex, basePath=path)
        .csv([glob_escape(f"{path}/ssn={session_id}") for session_id in sessions])
    )
    return records_df.withColumn("source_file", F.col("_metadata.file_name"))
