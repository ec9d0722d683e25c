"""Quarantine events that cannot be rolled up yet, and replay them once their project is configured."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import rollup
from tallyfold.operators.columns import declare_columns
from tallyfold.operators.events import (
    EVENT_JSON,
    line_events,
    extract_record_events,
    filter_has_project,
)
from tallyfold.operators.locations import AddressIndex
from tallyfold.operators.projects import Projects
from tallyfold.operators.reading import pinned_reading
from tallyfold.operators.skew import repartition_if_small
from tallyfold.sinks.documents import DocumentStore
from tallyfold.sinks.snapshots import publish_snapshot, read_snapshot
from tallyfold.workspace import staged

_SCHEMA = """
    record_id bigint, event_position int, arrived_at timestamp_ntz, project_id string, has_event_time boolean,
    event_json string, is_recovered boolean
"""
# Reserved micro-batch ids. The service numbers its micro-batches from 0, so it never writes these to a target.
_FIRST_PASS, _REPLAY = -1, -2


@dataclass(frozen=True)
class EventQuarantine:
    """A dead-letter table at ``path`` for events that cannot be written to the daily targets of ``store``.

    A replayed event keeps its row, with its JSON cleared and ``is_recovered`` set. Targets are written before the
    next quarantine snapshot, and under a reserved micro-batch id, so a partially failed step is safe to retry.
    """

    path: str
    store: DocumentStore
    addresses: AddressIndex

    def read(self, spark: SparkSession) -> DataFrame:
        return read_snapshot(spark, self.path, _SCHEMA)

    def _roll_up(self, events_df: DataFrame, projects: Projects, batch_id: int) -> None:
        with pinned_reading(events_df, projects) as parsed:
            documents_df = rollup.roll_up(
                parsed, self.addresses, "batch_start", sketches=self.store.is_flat
            )
            columns = declare_columns(parsed.schema, projects, parsed.scope)
            self.store.append_once(
                documents_df.withColumn("micro_batch", F.lit(batch_id)), columns
            )

    def admit(self, records_df: DataFrame, projects: Projects) -> None:
        """Roll up configured projects' events that have an event time, and quarantine all others that have a project."""
        flagged_df = projects.mark(
            filter_has_project(
                extract_record_events(records_df, *rollup.MEMBERS, EVENT_JSON)
            )
        )
        quarantined_json = F.expr(
            "if(is_configured AND event_time IS NOT NULL, NULL, event_json)"
        )
        with staged(flagged_df.withColumn("event_json", quarantined_json)) as events_df:
            self._roll_up(events_df.filter("is_configured"), projects, _FIRST_PASS)
            source_columns = ("record_id", "event_position", "arrived_at", "project_id")
            state_exprs = (
                "event_time IS NOT NULL AS has_event_time",
                "event_json",
                "false AS is_recovered",
            )
            publish_snapshot(
                events_df.filter("event_json IS NOT NULL").selectExpr(
                    *source_columns, *state_exprs
                ),
                self.path,
            )

    def replay(self, spark: SparkSession, projects: Projects) -> None:
        """Roll up the quarantined events whose project is now configured, using their original arrival times.

        Events without an event time stay quarantined, but still contribute to schema pinning, as they would have
        on the first pass.
        """
        quarantined_df = projects.mark(self.read(spark))
        is_recoverable = F.expr("is_configured AND has_event_time AND NOT is_recovered")
        if quarantined_df.filter(is_recoverable).isEmpty():
            return
        lines_df = quarantined_df.filter(
            "is_configured AND NOT is_recovered"
        ).selectExpr("arrived_at", "event_json AS body")
        with staged(
            line_events(repartition_if_small(lines_df), *rollup.MEMBERS)
        ) as events_df:
            self._roll_up(events_df, projects, _REPLAY)
        state_updates = {
            "event_json": F.when(~is_recoverable, F.col("event_json")),
            "is_recovered": F.col("is_recovered") | is_recoverable,
        }
        publish_snapshot(
            quarantined_df.withColumns(state_updates).drop("is_configured"), self.path
        )
