"""Incrementally update silver and gold tables from bronze streams.

Data can arrive arbitrarily late: an order may come weeks after its lines, and a correction years
after the sale. An event-time watermark would drop such rows, and stream-stream joins without one
would hold both tables as state. Instead, the stored tables serve as the state, and each batch is
upserted into them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from cartlake.lakehouse import Lakehouse
from cartlake.models.silver import VERSION_PRECEDENCE
from cartlake.models.warehouse import with_upstream
from cartlake.operators.stacking import union_with_label
from cartlake.plans.build import STAGES
from cartlake.plans.refresh import EXACT_POLICY, refresh_model, upsert_silver
from cartlake.session import run_in_parallel
from cartlake.sources.bronze import Bronze
from cartlake.streaming.job import StreamJob


def bronze_to_warehouse(
    lake: Lakehouse,
    streams: Mapping[str, DataFrame],
    downstream: Iterable[str] = (),
    precedence: tuple[str, ...] = VERSION_PRECEDENCE,
    bronze: Bronze | None = None,
) -> StreamJob:
    """Upsert each source's stream into its silver table, and refresh the `downstream` tables.

    A row replaces the existing row for its key only if it ranks higher by `precedence`, so neither
    row order nor a replayed batch changes the result. The streams run as one query, so there is a
    single writer. Silver inputs of `downstream` that have no stream must already be built.
    Product translations are looked up in `bronze`, which defaults to `lake.bronze`. After a
    restart, tables that have already committed the last batch skip it.
    """
    warehouse = lake.warehouse
    policy = replace(EXACT_POLICY, precedence=precedence)
    required_models, bronze = with_upstream(downstream), bronze or lake.bronze

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a stream with a new checkpoint skips nothing.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        marks = {"stream": query_id, "batch": batch_id} if query_id else None

        def upsert_source(source: str) -> int:
            name = f"silver_{source}"
            if warehouse[name].snapshot().marks == marks:
                return 0
            raw_df = batch_df.filter(f"_stream = '{source}'").select(
                *streams[source].columns
            )
            return upsert_silver(warehouse, name, raw_df, bronze, precedence, marks)

        with lake.run_log.run(
            "stream", "incremental", details={"batch": batch_id}
        ) as run:
            if len(streams) > 1:
                batch_df.persist()
            try:
                run.rows_written = sum(
                    run_in_parallel(lake.spark, upsert_source, streams)
                )
            finally:
                batch_df.unpersist()
            for stage in STAGES[1:]:
                models_to_refresh = [name for name in stage if name in required_models]
                run_in_parallel(
                    lake.spark,
                    lambda name: refresh_model(warehouse, name, policy),
                    models_to_refresh,
                )
        warehouse.tidy()

    checkpoint = lake.stream_progress / "-".join(["warehouse", *sorted(streams)])
    return StreamJob(
        union_with_label("_stream", dict(sorted(streams.items()))),
        process_batch,
        checkpoint,
    )
