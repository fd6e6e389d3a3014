"""Helpers to run streaming queries and read only the stored rows that a micro-batch can affect.

Most of these jobs must handle arbitrarily late data, so no watermark could bound their state.
They keep it in their output tables instead of in executor memory.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metercast.session import materialize
from metercast.sources.tables import Table

# How often a long-running job polls for new input.
POLL_INTERVAL = "5 seconds"

# State tables are partitioned by week, and sorted by day within each partition.
WEEKLY_PARTITIONING = ("day", 7)

BatchHandler = Callable[[DataFrame, str], None]


def start(
    writer: DataStreamWriter, folder: str, name: str, follow: bool
) -> StreamingQuery:
    """Start or resume a query. Unless ``follow`` is set, it stops after the available input."""
    trigger = {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/progress/{name}"
    )


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, name: str, follow: bool
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and an idempotency token that is stable on replay."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, f"{name}-{batch_id}")
    )
    return start(writer, folder, name, follow)


def run_stages(
    started_queries: Iterable[StreamingQuery],
    stages: Iterable[Iterable[Callable[[], StreamingQuery]]],
    follow: bool,
) -> None:
    """Run stages of dependent queries. If one fails, stop the others and raise its error.

    With ``follow``, all queries run concurrently. Otherwise each stage starts once the previous
    stage has processed its available input.
    """
    queries = list(started_queries)

    def await_all() -> None:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]

    try:
        for stage in stages:
            if not follow:
                await_all()
            queries.extend(start_query() for start_query in stage)
        await_all()
    finally:
        for query in queries:
            query.stop()


def read_matching_partitions(table: Table, batch: DataFrame) -> DataFrame:
    """Read the stored rows whose day or hour occurs in the batch, pruning all other partitions."""
    column, width = table.period
    (values,) = batch.agg(collect_set(column)).first()
    return table.read({value // width for value in values}).where(
        col(column).isin(values)
    )


def merge_into(
    table: Table,
    updates: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    token: str,
) -> None:
    """Upsert ``updates`` into the table. ``merge`` reduces new and stored rows to one per key."""
    changes = merge(updates)
    if table.n_writes():
        changes = materialize(changes)
        stored = read_matching_partitions(table, changes)
        changes = merge(
            stored.join(changes, list(table.keys), "left_semi").unionByName(changes)
        )
    table.append(changes, token)
