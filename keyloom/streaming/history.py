"""SCD Type 2 history maintained from a stream of observations that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.dates import OPEN_END_DATE, day_literal
from keyloom.functions.logic import all_not_null
from keyloom.operators.relational import latest_per_key, union_all
from keyloom.operators.scd2 import Dimension
from keyloom.sources.versioned import UpsertTable
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.runner import with_cached_batch, start


class ObservedHistory:
    """A dimension's history, built from observations of each key as of the date in column ``day``.

    A late row can split a version, and the versions after the split depend on later observations. The
    table therefore keeps one observation per key and day; those that start a version carry its ``end_dt``.
    Each batch reads only the buckets of its keys and writes only new or changed rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        stream_df: DataFrame,
        dimension: Dimension,
        day: str,
    ) -> None:
        self._warehouse = warehouse
        self._name = table
        self._dimension = dimension
        self._stream = stream_df.where(all_not_null(*dimension.keys, day)).select(
            *dimension.keys,
            *dimension.tracked,
            dimension.order,
            F.col(day).alias("eff_dt"),
        )
        schema = self._stream.withColumn("end_dt", F.col("eff_dt")).schema
        keys = [*dimension.keys, "eff_dt"]
        self._table = UpsertTable(
            warehouse.spark,
            warehouse.path(table),
            schema,
            keys,
            bucket_by=dimension.keys,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start merging the stream into the table."""
        return start(
            self._warehouse,
            self._name,
            self._stream,
            with_cached_batch(self._merge),
            every,
        )

    def versions(self) -> DataFrame:
        """Return all SCD Type 2 versions recorded so far."""
        return (
            self._table.read().where("end_dt IS NOT NULL").drop(self._dimension.order)
        )

    def _merge(self, batch_df: DataFrame) -> None:
        keys = self._dimension.keys
        stored_df = self._table.read_among(batch_df.select(*keys).distinct())
        combined_df = union_all(stored_df.withColumn("_stored", F.lit(True)), batch_df)
        observations_df = latest_per_key(
            combined_df, [*keys, "eff_dt"], [self._dimension.order, "_stored"]
        )

        tracked_values = F.struct(*self._dimension.tracked)
        key_window = Window.partitionBy(*keys)
        is_version_start = ~tracked_values.eqNullSafe(
            F.lag(tracked_values).over(key_window.orderBy("eff_dt"))
        )
        lookahead_window = key_window.orderBy(F.desc("eff_dt")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        next_start = F.min(F.when(F.col("_begins"), F.col("eff_dt"))).over(
            lookahead_window
        )
        end_date = F.when(
            F.col("_begins"),
            F.coalesce(F.date_sub(next_start, 1), day_literal(OPEN_END_DATE)),
        )
        history_df = observations_df.withColumn("_begins", is_version_start).withColumn(
            "_end_dt", end_date
        )

        changed_df = history_df.where(
            "_stored IS NULL OR end_dt IS DISTINCT FROM _end_dt"
        )
        self._table.upsert(
            changed_df.withColumn("end_dt", F.col("_end_dt")).select(*stored_df.columns)
        )
