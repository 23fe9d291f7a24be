"""Offering staged keys to hubs, and finding those that the hubs lack.

A hub row is identified by its hub, the source that owns the key, the business key ``bk`` and the
surrogate key ``gk``. A null ``gk`` equals a null ``gk``, so that such a key is registered only once.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.errors import Refused
from keyloom.functions.keys import business_key, composite_key, quoted, surrogate_key
from keyloom.functions.logic import any_of
from keyloom.operators.chunks import apply_chunks, chunks
from keyloom.operators.relational import union_all
from keyloom.sources.parquet import observe_metrics

HUB_ID_COLUMNS = ("hub_nm", "src_stm_id")
HUB_KEY_COLUMNS = (*HUB_ID_COLUMNS, "bk", "gk")
HUB_COLUMNS = (*HUB_KEY_COLUMNS, "upd_dttm")
PRIMARY_GK_COLUMN = "gk_pk"

# The groups of one key within a hub. Sorting is cheapest when the first column tells most rows apart.
BY_GK = ("gk", *HUB_ID_COLUMNS)
BY_BK = ("bk", *HUB_ID_COLUMNS)

# The text of these types differs between engines or time zones, so it cannot be a stored key.
_UNSUPPORTED_KEY_TYPES = ("float", "double", "timestamp", "binary")

_SALTS_PER_SOURCE = 16


class Hub(NamedTuple):
    """The part of a hub that holds the keys of one source."""

    name: str
    source_id: int


@dataclass(frozen=True, eq=False)
class KeyFeed:
    """One way in which a staging table offers keys to a hub: for all rows, or those of ``when``."""

    hub: Hub
    key_columns: tuple[str, ...]
    gk_column: str
    when: Column | None = None
    when_text: str | None = None

    def __str__(self) -> str:
        rows = (
            "all rows"
            if self.when is None
            else f"rows where {self.when_text or self.when}"
        )
        keys = f"({', '.join(self.key_columns)}) with {self.gk_column}"
        return f"{keys} into {self.hub.name} under source {self.hub.source_id}, from {rows}"


class Route(NamedTuple):
    """Sends the rows whose ``field`` holds one of ``values`` to a hub."""

    hub: Hub
    field: str
    values: Sequence[object]

    def picks(self) -> Column:
        """Whether the route picks a row. A null field is never picked."""
        return F.col(quoted(self.field)).isin(list(self.values))


def foreign_key_feed(hub: Hub, column: str) -> KeyFeed:
    """A foreign key: its values go to the hub, under the id of the table that they refer to."""
    return KeyFeed(hub, (column,), f"gk_{column}")


def polymorphic_key_feeds(column: str, routes: Iterable[Route]) -> list[KeyFeed]:
    """A polymorphic foreign key: a row follows every route that picks it, or none."""
    return [
        KeyFeed(route.hub, (column,), f"gk_{column}", route.picks()) for route in routes
    ]


def primary_key_feed(
    hub: Hub, columns: Sequence[str], rule: Column | None = None
) -> KeyFeed:
    """A table's own key, for the rows that pass the rule."""
    return KeyFeed(hub, tuple(columns), PRIMARY_GK_COLUMN, rule)


def belongs_to_hub(hub: Hub) -> Column:
    """Whether a row belongs to the hub."""
    return (F.col("hub_nm") == hub.name) & (F.col("src_stm_id") == hub.source_id)


def belongs_to_any_hub(hubs: Collection[Hub]) -> Column:
    """Whether a row belongs to any of the hubs. The condition reaches the file scan."""
    return any_of(belongs_to_hub(hub) for hub in hubs)


def find_key_column_errors(staging: DataFrame, names: Iterable[str]) -> set[str]:
    """What keeps any of these columns of a table from holding keys."""
    types = dict(staging.dtypes)
    return {
        (
            f"column {name} of type {types[name]} cannot be a key"
            if name in types
            else f"unknown column {name}"
        )
        for name in names
        if name not in types or types[name] in _UNSUPPORTED_KEY_TYPES
    }


def extract_keys_in_chunks(
    staging: DataFrame, feeds: Iterable[KeyFeed]
) -> DataFrame | None:
    """The keys that any number of feeds offer, from one scan per chunk of them. ``None`` without feeds."""

    def add(earlier: DataFrame | None, chunk: list[KeyFeed]) -> DataFrame:
        offers = extract_keys(staging, chunk)
        return (
            offers if earlier is None else deduplicate_keys(union_all(earlier, offers))
        )

    return apply_chunks(None, chunks(feeds), add)


def extract_keys(staging: DataFrame, feeds: Sequence[KeyFeed]) -> DataFrame:
    """One row per staged row and feed that takes it: the hub key, its session as ``origin``, and ``feed_no``.

    All feeds are served by one scan of just the columns that they name.
    """
    if problems := find_key_column_errors(
        staging,
        (name for feed in feeds for name in (*feed.key_columns, feed.gk_column)),
    ):
        raise Refused("; ".join(sorted(problems)))

    def offer(feed: KeyFeed) -> Column:
        key = F.struct(
            F.lit(feed.hub.name).alias("hub_nm"),
            F.lit(feed.hub.source_id).cast("bigint").alias("src_stm_id"),
            composite_key(feed.key_columns).alias("bk"),
            F.col(quoted(feed.gk_column)).alias("gk"),
        )
        return key if feed.when is None else F.when(feed.when, key)

    if all(feed.when is not None for feed in feeds):
        staging = staging.where(any_of(feed.when for feed in feeds))
    offers = F.posexplode(F.array(*map(offer, feeds))).alias("feed_no", "offer")
    rows = staging.select(offers, F.col("ssn").cast("bigint").alias("origin"))
    return rows.where("offer IS NOT NULL").select("offer.*", "origin", "feed_no")


def deduplicate_keys(offers: DataFrame) -> DataFrame:
    """Each offered key once, with its lowest ``origin``."""
    return offers.groupBy(*HUB_KEY_COLUMNS).agg(F.min("origin").alias("origin"))


def flag_new_keys(
    offers: DataFrame, hub_rows: DataFrame, identity: Sequence[str] = HUB_KEY_COLUMNS
) -> DataFrame:
    """Each offered key once, with its lowest ``origin`` and whether it ``is_new`` to the hubs.

    Offers and hub rows meet in one aggregate. So there is a single shuffle, and the repeats of a
    hot key, on either side, collapse before it.
    """
    both = union_all(
        offers.select(*identity, "origin", F.lit(True).alias("_offered")),
        hub_rows.select(*identity, F.lit(False).alias("_offered")),
    )
    keys = both.groupBy(*identity).agg(
        F.min("origin").alias("origin"),
        F.bool_and("_offered").alias("is_new"),
        F.bool_or("_offered").alias("_offered"),
    )
    return keys.where("_offered").drop("_offered")


def find_new_keys(offers: DataFrame, hub_rows: DataFrame) -> DataFrame:
    """The distinct offered keys that the hubs lack, with their lowest ``origin``."""
    return flag_new_keys(offers, hub_rows).where("is_new").drop("is_new")


def prepare_keys_for_append(
    offers: DataFrame, hub_rows: DataFrame
) -> tuple[DataFrame, Observation]:
    """The new keys, arranged for writing, and the ``hubs`` with their ``key_qty`` and ``ins_qty`` once written.

    Offers without ``gk`` are compared by business key alone. Known keys go no further than the aggregate
    that finds them, except as counts. These are picked up in the writing stage, where a repeated task
    does not count twice.
    """
    keys = flag_new_keys(
        offers, hub_rows, [name for name in HUB_KEY_COLUMNS if name in offers.columns]
    )
    # Asking for the origin too leaves both branches the same aggregate, so that they share its scan and shuffle.
    counts = (
        F.count("*").alias("key_qty"),
        F.count_if("is_new").alias("ins_qty"),
        F.min("origin").alias("origin"),
    )
    tallies = keys.groupBy(*HUB_ID_COLUMNS).agg(
        F.struct(*HUB_ID_COLUMNS, *counts).alias("_tally")
    )
    new = repartition_for_write(keys.where("is_new").drop("is_new"))
    both, observation = observe_metrics(
        union_all(new, tallies), {"hubs": F.collect_list("_tally")}
    )
    return both.where("_tally IS NULL").drop("_tally"), observation


def repartition_for_write(hub_rows: DataFrame) -> DataFrame:
    """The rows, partitioned so that each source gets few files and no task gets much.

    Straight from an aggregate, every task would write a small file for every source. The salt spreads
    a large source over some tasks, and adaptive execution splits or merges these by their size.
    """
    salted = hub_rows.withColumn("_salt", F.pmod(F.hash("bk"), _SALTS_PER_SOURCE))
    return salted.hint("rebalance", "src_stm_id", "_salt").drop("_salt")


def add_surrogate_keys(
    rows: DataFrame, own_key: Sequence[str], references: Iterable[str]
) -> DataFrame:
    """The keyed twin of a staging table: ``bk_pk``, ``gk_pk``, and ``gk_<column>`` per reference."""
    derived = {f"gk_{name}": surrogate_key(business_key(name)) for name in references}
    keyed = rows.withColumn("bk_pk", composite_key(own_key))
    return keyed.withColumns(
        {PRIMARY_GK_COLUMN: surrogate_key(F.col("bk_pk")), **derived}
    )
