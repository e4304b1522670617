"""Table-level lineage of the warehouse: resolves each table by name and defines how it is built."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from clientmart.functions.sql import literal
from clientmart.operators.frames import union_all
from clientmart.operators.joins import semi_join_keys, lookup_join
from clientmart.operators.sieves import find_duplicate_hashes, build_bloom_filter
from clientmart.plans import curated, gold, quality, silver
from clientmart.plans.entities import DEPOSIT, ENTITIES, SIGNUP, VENDOR_DEPOSIT, Entity
from clientmart.runtime import for_each, is_large
from clientmart.settings import Settings
from clientmart.sources.registry import FILE_KEY, MANIFEST, WITHDRAWN_FILES
from clientmart.sources.warehouse import Snapshot


class Layers:
    """Resolves table names to DataFrames, reading stored tables and deriving the rest from upstream layers.

    The same report code can therefore run on a published warehouse, where it scans gold, or on bronze tables alone,
    where Spark computes only the required tables and columns. ``given`` tables override stored ones,
    which lets jobs build a subset of a layer from a subset of its input.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        settings: Settings,
        given: Mapping[str, DataFrame] | None = None,
    ):
        self.stored = snapshot
        self.settings = settings
        self._tables = dict(given or {})
        self._published = snapshot.tables.keys() - self._tables.keys()
        self._on_disk = set(self._published)
        self._at_hand = snapshot.tables.keys() | self._tables.keys()
        self._doubts: dict[Entity, DataFrame] = {}
        self._strangers: dict[Entity, DataFrame] = {}
        self._unread_files: DataFrame | None = None
        self._deposit_repeats: DataFrame | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            is_derived = name in _DEFINITIONS and not self.has(name)
            self._tables[name] = (
                self.derive(name) if is_derived else self.stored.read(name)
            )
        return self._tables[name]

    def find(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a table's rows that match ``keys``, with partition pruning for stored tables."""
        return (
            self.stored.find(name, keys)
            if name in self._published
            else semi_join_keys(self[name], keys)
        )

    def since(self, name: str, column: str, start_date: date) -> DataFrame:
        """Return a table's rows on or after ``start_date``, with partition pruning for stored tables."""
        if name in self._published:
            return self.stored.read_since(name, column, start_date)
        return self[name].where(f"{column} >= {literal(start_date)}")

    def known_among(self, clients: DataFrame) -> DataFrame:
        """Return the distinct ``client_id`` values in ``clients`` that have a signup."""
        return self.find(
            SIGNUP.table if self.has(SIGNUP.table) else "known_clients", clients
        ).select("client_id")

    def derive(self, name: str) -> DataFrame:
        """Build a table from its inputs, even if it is stored."""
        return _DEFINITIONS[name](self)

    def keep(self, *names: str) -> Layers:
        """Materialize the named tables for reuse, unless they are already stored."""
        derived = [name for name in names if name not in self._on_disk]
        self._tables |= for_each(
            self.stored.spark, derived, lambda name: self.stored.hold(self[name])
        )
        self._on_disk.update(derived)
        self._at_hand.update(derived)
        return self

    def has(self, name: str) -> bool:
        """Return whether the table is stored, overridden or materialized, and so doesn't need to be derived."""
        return name in self._at_hand

    def keep_rejections(self) -> Layers:
        """Materialize the quarantine table unless it is stored, validating the six sources concurrently."""
        if not self.has("silver_quarantine"):
            self.keep("known_clients")
            rejected_by_entity = for_each(
                self.stored.spark,
                ENTITIES,
                lambda entity: self.stored.hold(self.rejected(entity)),
            )
            self._tables["silver_quarantine"] = union_all(rejected_by_entity.values())
        return self

    def rows_read(self, entity: Entity) -> DataFrame:
        """Return the bronze rows to validate for silver.

        A large vendor table has too many readable files to broadcast, so the unreadable ones are excluded instead.
        """
        bronze = self[entity.source.table]
        if entity is not VENDOR_DEPOSIT or not is_large(bronze):
            return self.readable(entity, bronze)
        if self._unread_files is None:
            self._unread_files = self.stored.hold(
                silver.unread_vendor_files(bronze, self["vendor_headers"])
            )
        return silver.exclude_files(bronze, self._unread_files)

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows from withdrawn file versions."""
        if WITHDRAWN_FILES not in self.stored:
            return df
        return lookup_join(
            df, self[WITHDRAWN_FILES].select(*FILE_KEY), FILE_KEY, "left_anti"
        )

    def readable(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Filter to rows from files that are eligible for silver."""
        if entity is VENDOR_DEPOSIT:
            return silver.readable_vendor_rows(df, self["vendor_headers"])
        return self.without_withdrawn(df)

    def known_clients_for(self, entity: Entity) -> DataFrame | None:
        """Return the clients with a signup, if the entity checks referential integrity."""
        return self["known_clients"] if entity.needs_known_client else None

    def strangers(self, entity: Entity) -> DataFrame | None:
        """For a large bronze table, return its clients without a signup, if the entity checks referential integrity."""
        bronze = self[entity.source.table]
        if (
            entity.needs_known_client
            and entity not in self._strangers
            and is_large(bronze)
        ):
            unknown_clients = silver.find_unknown_clients(
                silver.parse_rows(entity.source, bronze), self["known_clients"]
            )
            self._strangers[entity] = self.stored.hold(unknown_clients)
        return self._strangers.get(entity)

    def doubts(self, entity: Entity) -> DataFrame | None:
        """For a large bronze table, return a Bloom filter of the rows whose validation may depend on other rows."""
        if entity not in self._doubts and is_large(bronze := self[entity.source.table]):
            parsed = silver.parse_rows(entity.source, bronze)
            known_clients = self.known_clients_for(entity)
            self._doubts[entity] = self.stored.hold(
                silver.build_suspect_filter(
                    entity, parsed, known_clients, self.strangers(entity)
                )
            )
        return self._doubts.get(entity)

    def deposit_repeats(self) -> DataFrame | None:
        """If either deposit table is large, materialize both and return a Bloom filter of duplicate ids in their union."""
        deposit_entities = (DEPOSIT, VENDOR_DEPOSIT)
        inputs = (
            self[entity.table if self.has(entity.table) else entity.source.table]
            for entity in deposit_entities
        )
        if self._deposit_repeats is None and any(map(is_large, inputs)):
            self.keep(*(entity.table for entity in deposit_entities))
            ids = union_all(
                self[entity.table].select("deposit_id") for entity in deposit_entities
            )
            self._deposit_repeats = self.stored.hold(
                build_bloom_filter(find_duplicate_hashes(ids, "deposit_id"))
            )
        return self._deposit_repeats

    def rejected(self, entity: Entity) -> DataFrame:
        """Return the entity's quarantined rows."""
        staged = silver.stage_rows(entity, self.rows_read(entity), self.settings)
        return silver.rejected_staged(
            entity, staged, self.known_clients_for(entity), self.doubts(entity)
        )

    def warnings(self, entity: Entity) -> list[DataFrame]:
        """Return the entity's silver data quality findings, excluding rejections."""
        file_findings = (
            [quality.header_findings(self["vendor_headers"])]
            if entity is VENDOR_DEPOSIT
            else []
        )
        bronze = self.rows_read(entity).where(
            f"{entity.method_alias} IS NOT NULL" if entity.method_alias else "true"
        )
        staged = silver.stage_rows(entity, bronze, self.settings)
        return [
            *file_findings,
            *quality.row_warnings(entity, staged, self.known_clients_for(entity)),
        ]


def _known_clients(layers: Layers) -> DataFrame:
    if layers.has(SIGNUP.table):
        return layers[SIGNUP.table].select("client_id")
    return (
        silver.candidates(SIGNUP, layers.rows_read(SIGNUP))
        .select("client_id")
        .distinct()
    )


def _silver_table(entity: Entity, layers: Layers) -> DataFrame:
    bronze = layers.rows_read(entity)
    known_clients = layers.known_clients_for(entity)
    return silver.accepted(
        entity,
        bronze,
        known_clients,
        layers.settings,
        layers.doubts(entity),
        layers.strangers(entity),
    )


def _silver_or_candidates(entity: Entity, layers: Layers) -> DataFrame:
    """Return the silver table if available, otherwise its candidate rows. Leaving deduplication to the caller saves a shuffle."""
    if layers.has(entity.table):
        return layers[entity.table]
    candidates = silver.candidates(
        entity, layers.rows_read(entity), layers.known_clients_for(entity)
    )
    return silver.standardize_rows(entity, candidates, layers.settings)


def _fact_deposit(layers: Layers) -> DataFrame:
    """Build the deposit fact table. The Bloom filter is built first so that the tables it materializes are reused."""
    duplicate_filter = layers.deposit_repeats()
    return gold.fact_deposit(
        _silver_or_candidates(DEPOSIT, layers),
        _silver_or_candidates(VENDOR_DEPOSIT, layers),
        duplicate_filter,
    )


def _client_activity(layers: Layers) -> DataFrame:
    """Build client activity. Every input that has to be derived depends on signups, so they are materialized first."""
    if not all(map(layers.has, curated.ACTIVITY_INPUTS)):
        layers.keep(SIGNUP.table)
    return curated.client_activity(
        *(layers[table] for table in curated.ACTIVITY_INPUTS)
    )


def _current_findings(layers: Layers) -> DataFrame:
    return union_all(
        [
            quality.rejection_findings(layers["silver_quarantine"]),
            *(warnings for entity in ENTITIES for warnings in layers.warnings(entity)),
            quality.change_log_findings(
                layers["silver_client_cdc"], layers["known_clients"]
            ),
        ]
    )


_DEFINITIONS: dict[str, Callable[[Layers], DataFrame]] = {
    # Silver
    "vendor_headers": lambda layers: silver.validate_headers(
        layers.without_withdrawn(layers[MANIFEST])
    ),
    "known_clients": _known_clients,
    **{entity.table: partial(_silver_table, entity) for entity in ENTITIES},
    "silver_quarantine": lambda layers: union_all(
        layers.rejected(entity) for entity in ENTITIES
    ),
    "current_findings": _current_findings,
    # Gold
    "client_base_state": lambda layers: gold.build_base_state(
        layers["silver_client_signup"],
        layers["silver_client_profile"],
        layers["silver_client_cdc"],
        layers.settings.run_time,
    ),
    "dim_client_current": lambda layers: gold.current_clients(
        layers["silver_client_signup"],
        layers["silver_client_profile"],
        layers["silver_client_cdc"],
        layers.settings,
    ),
    "dim_client_status_risk_scd": lambda layers: gold.status_history(
        layers["client_base_state"], layers["silver_client_cdc"]
    ),
    "fact_client_balance_history": lambda layers: gold.balance_history(
        layers["client_base_state"],
        layers["silver_client_cdc"],
        layers.settings.carry_balance,
    ),
    "fact_signup": lambda layers: gold.fact_signup(layers["silver_client_signup"]),
    "fact_deposit": _fact_deposit,
    "fact_trade": lambda layers: gold.fact_trade(layers["silver_client_trade"]),
    "fact_vendor_deposit_reconciliation": lambda layers: gold.reconcile_vendor_deposits(
        layers["silver_vendor_deposit"], layers["fact_deposit"]
    ),
    # Curated
    "client_activity": _client_activity,
}
