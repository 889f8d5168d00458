"""Inject a failure into a report run to check that a restart recovers the target."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaxtally.plans.publication import publish_all_reports
from vaxtally.sinks.documents import DocumentStore


class SimulatedFailure(RuntimeError):
    """Raised to deliberately interrupt a run between two writes."""


@dataclass
class FaultInjectingStore(DocumentStore):
    """Store wrapper that delegates a fixed number of writes and fails on the next one."""

    store: DocumentStore
    writes_left: int

    def write(self, collection: str, documents: DataFrame, mode: str) -> None:
        if self.writes_left == 0:
            raise SimulatedFailure(f"Stopped before the {mode} of {collection}")
        self.store.write(collection, documents, mode)
        self.writes_left -= 1

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        return self.store.read(spark, collection, schema)


def simulate_restart(
    records: DataFrame, store: DocumentStore, stop_after_writes: int = 1
) -> None:
    """Publish the reports, republish with an injected failure, then restart.

    The default failure point is the worst case: the male zone documents are written, the female
    ones are not, and the other collections still hold the previous run's output.
    """
    publish_all_reports(records, store)
    try:
        publish_all_reports(records, FaultInjectingStore(store, stop_after_writes))
    except SimulatedFailure:
        publish_all_reports(records, store)
    else:
        raise ValueError(
            f"A run is complete after {stop_after_writes} writes; nothing was stopped"
        )
