"""Bulk loading into a workspace: imports, backfills and dead-letter reprocessing."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct, when

from shelfwatch.concurrency import run_concurrently
from shelfwatch.feeds import FEEDS, Feed
from shelfwatch.functions.times import utc_date
from shelfwatch.operators import validation
from shelfwatch.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, record
from shelfwatch.sources.folders import materialize
from shelfwatch.sources.tables import (
    AppendTable,
    SharedTable,
    UpsertTable,
    create_empty_df,
)
from shelfwatch.sources.workspace import Workspace
from shelfwatch.streaming.ingest import Ingest
from shelfwatch.streaming.job import StreamingJob

IMPORT_WRITER = "import"

# Fallback key for producers that sent ``id`` instead of ``_id``.
ID_KEY_ALIASES = {"_id": "id"}

_DEAD_LETTER_SCHEMA = record(feed=TEXT, message_id=LONG, raw_message=TEXT)
_REPORTED_COLUMNS = ["id", "product_id", "timestamp"]


class FileImporter(StreamingJob):
    """Imports external rows into a landed or dead-letter table, processing each file once."""

    def run(self, name: str, table: SharedTable, rows: DataFrame) -> None:
        write_batch = partial(import_rows, table)
        self._start(
            f"import-{name}", rows, write_batch, single_pass=True
        ).awaitTermination()


class Backfill(Ingest):
    """Ingests stored messages. Its checkpoint tracks which files each run has consumed."""

    kind = "backfill"


def import_rows(table: SharedTable, rows: DataFrame, batch: int = 0) -> None:
    """Idempotently append a batch of external rows to a landed or dead-letter table."""
    dated_df = rows.withColumn("event_date", utc_date("timestamp"))
    aligned_df = dated_df.unionByName(
        create_empty_df(rows.sparkSession, table.schema), allowMissingColumns=True
    )
    table.writer(IMPORT_WRITER).append(aligned_df, batch)


def reprocess_dead_letters(
    workspace: Workspace,
    dead_letters: DataFrame,
    key_aliases: Mapping[str, str] = ID_KEY_ALIASES,
) -> DataFrame:
    """Revalidate stored dead letters, load those that now pass, and return the outcome of each.

    ``key_aliases`` resolves misnamed keys; for any other fix, update ``raw_message`` beforehand.
    Messages recovered by an earlier run are skipped, and the stored dead letters are not modified.
    Messages with invalid UTF-8 are unrecoverable and are excluded.
    """
    outcomes_table = UpsertTable(
        workspace.table_folder("replay_outcomes"),
        record(
            _DEAD_LETTER_SCHEMA,
            recovered=BOOLEAN,
            failure_reason=TEXT,
            id=TEXT,
            product_id=TEXT,
            timestamp=TIMESTAMP,
        ),
        _DEAD_LETTER_SCHEMA.names,
    )
    # A run is complete once its outcomes are written. Snapshot its input first, so that retrying an
    # interrupted run processes the same dead letters even if more have arrived since.
    batch_id = outcomes_table.next_batch()
    worklist_table = AppendTable(
        workspace.table_folder("replay_worklist"), _DEAD_LETTER_SCHEMA
    )
    worklist_table.append(
        dead_letters.filter(col("failure_reason") != validation.INVALID_UTF8)
        .select(_DEAD_LETTER_SCHEMA.names)
        .distinct()
        .join(
            outcomes_table.read().filter("recovered"),
            _DEAD_LETTER_SCHEMA.names,
            "left_anti",
        ),
        batch_id,
    )

    def reprocess_feed(feed: Feed) -> DataFrame:
        pending_df = worklist_table.read_batch(batch_id).filter(
            col("feed") == feed.name
        )
        messages = pending_df.select(
            "message_id", struct("*").alias("letter"), col("raw_message").alias("value")
        )
        validated_df = materialize(
            validation.validate_messages(messages, feed, key_aliases)
        )
        accepted_df = validation.get_accepted_rows(validated_df, current_timestamp())
        workspace.landed(feed).writer("replay").append(accepted_df, batch_id)
        is_recovered = ~validation.is_rejected()
        reported_cols = [
            when(is_recovered, col(name)).alias(name) for name in _REPORTED_COLUMNS
        ]
        return validated_df.select(
            "letter.*",
            is_recovered.alias("recovered"),
            "failure_reason",
            *reported_cols,
        )

    outcome_dfs = run_concurrently(
        workspace.spark, [partial(reprocess_feed, feed) for feed in FEEDS]
    )
    outcomes_table.upsert(reduce(DataFrame.unionByName, outcome_dfs), batch_id)
    return outcomes_table.read()
