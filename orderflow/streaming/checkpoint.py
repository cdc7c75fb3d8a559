"""Read-only access to the progress recorded in a streaming checkpoint."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get_json_object, lit, replace, split, when

from orderflow.schemas import LONG, STRING, build_schema
from orderflow.sources.folder import Folder

# An offset log entry has a version line and a metadata line, followed by one line per source.
_OFFSET_LOG_HEADER_LINES = 2


@dataclass(frozen=True)
class Checkpoint:
    """A checkpoint as of ``last_batch``, the latest committed micro-batch id, or -1 if there is none.

    Sources are indexed from 0 in the order they appear in the query.
    """

    folder: Folder
    last_batch: int

    @classmethod
    def read(cls, folder: Folder) -> "Checkpoint":
        return cls(
            folder,
            max(
                (int(name) for name in (folder / "commits").names() if name.isdigit()),
                default=-1,
            ),
        )

    def last_batch_times(self) -> tuple[datetime, datetime]:
        """Return the times at which the last batch was planned and committed."""
        offset_file, commit_file = (
            self.folder / log / self.last_batch for log in ("offsets", "commits")
        )
        return offset_file.modified_at(), commit_file.modified_at()

    def offsets_after(self, batch_id: int, source_index: int = 0) -> str | None:
        """Return a source's end offsets for a recent batch as source-specific JSON, or None if it had none yet."""
        lines = (
            (self.folder / "offsets" / batch_id).read_text().splitlines()
            if batch_id >= 0
            else []
        )
        offsets = dict(enumerate(lines[_OFFSET_LOG_HEADER_LINES:])).get(
            source_index, "-"
        )
        return None if offsets == "-" else offsets

    def with_log_offset(
        self, df: DataFrame, uri_column: str, source_index: int = 0
    ) -> DataFrame:
        """Add ``log_offset``: the file source log offset at which each row's file was discovered, or null."""
        source_log = self.folder / "sources" / source_index
        if not source_log.exists():
            return df.withColumn("log_offset", lit(None).cast(LONG))
        reader = source_log.spark.read.schema(
            build_schema(path=STRING, batchId=LONG)
        ).option("ignoreMissingFiles", "true")
        files_df = (
            reader.json(source_log.uri)
            .select(_normalize_uri("path"), "batchId")
            .distinct()
            .toDF("_file", "log_offset")
        )
        joined_df = df.withColumn("_file", _normalize_uri(uri_column)).join(
            files_df, "_file", "left"
        )
        return joined_df.select(*df.columns, "log_offset")

    def with_source_batch(self, df: DataFrame, uri_column: str) -> DataFrame:
        """Add the ``batch_id`` that read each row's file from the first source, defaulting to the next batch id.

        A source's offset does not advance in batches where only other sources had new data, so offsets are
        mapped to batch ids through the offset log. Spark retains its last 100 entries; older batch ids are
        extrapolated backwards.
        """
        next_batch_id = lit(self.last_batch + 1).cast(LONG)
        if self.last_batch < 0:
            return df.withColumn("batch_id", next_batch_id)
        reader = self.folder.spark.read.option("ignoreMissingFiles", "true")
        parsed_offset = get_json_object(
            split("value", "\n")[_OFFSET_LOG_HEADER_LINES], "$.logOffset"
        ).cast(LONG)
        first_batch_by_offset = dict(
            reader.text((self.folder / "offsets").uri, wholetext=True)
            .select(
                parsed_offset.alias("log_offset"),
                col("_metadata.file_name").try_cast(LONG).alias("batch_id"),
            )
            .dropna()
            .groupBy("log_offset")
            .min("batch_id")
            .collect()
        )
        min_offset = min(first_batch_by_offset, default=0)
        offset = col("log_offset")
        batch_id_expr = when(
            offset < min_offset,
            offset - min_offset + first_batch_by_offset.get(min_offset, 0),
        )
        for end_offset, batch_id in sorted(first_batch_by_offset.items()):
            batch_id_expr = batch_id_expr.when(offset <= end_offset, batch_id)
        with_offset_df = self.with_log_offset(df, uri_column)
        return with_offset_df.select(
            *df.columns, batch_id_expr.otherwise(next_batch_id).alias("batch_id")
        )


def _normalize_uri(uri_column: str) -> Column:
    """Normalize ``:///`` to ``:/``, because Spark writes URIs without a host in both forms."""
    return replace(uri_column, lit(":///"), lit(":/"))
