"""Extract and validate links: the relationships between hub keys in staged rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.keys import quoted
from keyloom.functions.logic import all_not_null
from keyloom.operators.hubs import Hub, belongs_to_hub, find_key_column_errors
from keyloom.operators.relational import null_safe_join

LOADED, NO_KEY = "loaded", "no_key"


class LinkEnd(NamedTuple):
    """One side of a relationship: its ``name``, the staging column with its surrogate key, and its hub."""

    name: str
    gk_column: str
    hub: Hub


@dataclass(frozen=True)
class Link:
    """A link table with one ``<name>_gk`` column for each of its ends."""

    table: str
    ends: tuple[LinkEnd, ...]

    @property
    def keys(self) -> list[str]:
        """The columns that identify a relationship."""
        return [f"{end.name}_gk" for end in self.ends]

    def offers(self, staging_df: DataFrame) -> DataFrame:
        """Extract the relationship from each staged row, with its session as ``first_ssn``."""
        if errors := find_key_column_errors(
            staging_df, (end.gk_column for end in self.ends)
        ):
            raise Refused("; ".join(sorted(errors)))
        columns = [
            F.col(quoted(end.gk_column)).alias(key)
            for end, key in zip(self.ends, self.keys)
        ]
        return staging_df.select(
            *columns, F.col("ssn").cast("bigint").alias("first_ssn")
        )

    def unknown(self, staged_links: DataFrame, existing_links: DataFrame) -> DataFrame:
        """Return the distinct staged links not yet stored, with their minimum ``first_ssn``. Nulls group together."""
        distinct_links = staged_links.groupBy(*self.keys).agg(
            F.min("first_ssn").alias("first_ssn")
        )
        return distinct_links.join(existing_links, self.keys, "left_anti")

    def judge(self, relationships: DataFrame, hub_df: DataFrame) -> DataFrame:
        """Check referential integrity against the hubs and add an ``outcome`` column.

        The outcome is ``no_key`` if any key is null, ``no_<name>`` for the first end missing from
        its hub, or ``loaded`` otherwise.
        """
        outcome = F.when(~all_not_null(*self.keys), NO_KEY)
        joined_df = relationships
        for end, key in zip(self.ends, self.keys):
            hub_keys = (
                hub_df.where(belongs_to_hub(end.hub))
                .select(F.col("gk").alias(key))
                .distinct()
            )
            joined_df = null_safe_join(
                joined_df, hub_keys.withColumn(f"_has_{key}", F.lit(True)), [key]
            )
            outcome = outcome.when(F.isnull(f"_has_{key}"), f"no_{end.name}")
        return joined_df.select(
            *relationships.columns, outcome.otherwise(LOADED).alias("outcome")
        )
