"""A single pipeline run that derives each table from the sources on first access."""

from collections import defaultdict
from collections.abc import Callable
from datetime import date
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from fundsieve.concurrency import run_in_parallel
from fundsieve.functions.times import utc_now
from fundsieve.jobs.recipes import TABLE_SPECS
from fundsieve.operators.merge import Scd2Policy
from fundsieve.plans.detection.rules import Rule, collect_usable_rules
from fundsieve.plans.star.dimensions import RATING_HISTORY
from fundsieve.sources.scratch import materialize
from fundsieve.sources.tables import Tables
from fundsieve.sources.warehouse import Label, Warehouse


class Build:
    """The tables of a single pipeline run, accessed by name.

    `build["fact_alerts"]` resolves its dependencies back to the sources. Tables passed to `keep` or `store`
    are written to the warehouse as they are built. The rest remain lazy DataFrames, so querying a table
    computes only the columns and joins it needs.

    Writes are tagged with the run's `label`, if set, so a resumed run does not repeat them.
    """

    def __init__(
        self,
        sources: Tables,
        warehouse: Warehouse,
        as_of: date,
        label: Label | None = None,
        customer_history: Scd2Policy = RATING_HISTORY,
    ):
        self.spark = warehouse.spark
        self.sources = sources
        self.warehouse = warehouse
        self.as_of = as_of
        self.label = label
        self.customer_history = customer_history
        self.run_time = utc_now()
        self._stored = {
            name for name, spec in TABLE_SPECS.items() if spec.always_stored
        }
        self._results: dict[str, Any] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)

    def __getitem__(self, name: str) -> DataFrame:
        return self._once(name, lambda: self._make(name))

    @property
    def rules(self) -> list[Rule]:
        """The usable rules from this run's rule table."""
        return self._once("rules", lambda: collect_usable_rules(self["rule_table"]))

    def fetch(self, *names: str) -> dict[str, DataFrame]:
        """Build the given tables in parallel and return them by name."""
        return dict(
            zip(
                names, run_in_parallel(self.spark, self.__getitem__, names), strict=True
            )
        )

    def keep(self, *names: str) -> None:
        """Mark tables to be written to the warehouse on next access."""
        for name in set(names) - self._stored:
            # Invalidate the cached lazy DataFrames so they are rebuilt from the persisted table.
            for lazy_name in TABLE_SPECS.keys() - self._stored:
                self._results.pop(lazy_name, None)
            self._stored.add(name)
            if dimension := TABLE_SPECS[name].stored_with:
                self.keep(dimension)

    def store(self, *names: str) -> dict[str, DataFrame]:
        """Write tables to the warehouse immediately and return the persisted tables."""
        self.keep(*names)
        return self.fetch(*names)

    def stores(self, name: str) -> bool:
        return name in self._stored

    def use(self, name: str, df: DataFrame) -> None:
        """Register a precomputed table, such as one read from the warehouse when resuming a run."""
        self._stored.add(name)
        self._results[name] = df

    def _make(self, name: str) -> DataFrame:
        if name not in TABLE_SPECS:
            return self.sources[name]
        spec = TABLE_SPECS[name]
        df = spec.derive(self)
        if self.stores(name):
            return spec.write(self.warehouse, name, df, self.label)
        return materialize(df, name) if spec.shared else df

    def _once(self, name: str, factory: Callable[[], Any]) -> Any:
        with self._locks[name]:
            if name not in self._results:
                self._results[name] = factory()
            return self._results[name]
