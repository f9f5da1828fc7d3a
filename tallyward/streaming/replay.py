"""Replay stored tables through a streaming job in arrival order to simulate incremental processing."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from tallyward.functions.sql import literal
from tallyward.runtime import run_concurrently, scratch_folder
from tallyward.streaming.job import StreamJob


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    arrival_col: str,
    combine_streams: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None,
    deliveries: int = 3,
) -> None:
    """Replay ``tables`` in batches of roughly equal size, split by the timestamp or number in ``arrival_col``.

    After each batch lands, the job starts, catches up from its checkpoint and stops, as it would
    under a scheduler. ``combine_streams`` builds the job's input from the per-table streams; the default is a union.
    """
    spark = job.spark
    batch_index_expr = _replay_batch_expr(tables, arrival_col, deliveries)

    def land_batch(name: str, batch_index: int, landing_dir: str) -> DataFrame:
        tables[name].filter(f"{batch_index_expr} = {batch_index}").write.mode(
            "append"
        ).parquet(f"{landing_dir}/{name}")
        return spark.readStream.schema(tables[name].schema).parquet(
            f"{landing_dir}/{name}"
        )

    with scratch_folder(spark, "landing") as folder:
        for batch_index in range(deliveries):
            streams = run_concurrently(
                spark,
                *(partial(land_batch, name, batch_index, folder) for name in tables),
            )
            stream = (
                combine_streams(dict(zip(tables, streams)))
                if combine_streams
                else reduce(DataFrame.union, streams)
            )
            job.start(stream).awaitTermination()


def _replay_batch_expr(
    tables: Mapping[str, DataFrame], arrival_col: str, deliveries: int
) -> str:
    arrivals_df = reduce(
        DataFrame.union, (df.select(arrival_col) for df in tables.values())
    )
    quantiles = ", ".join(literal(i / deliveries) for i in range(1, deliveries + 1))
    cutoffs = (
        arrivals_df.selectExpr(
            f"percentile_approx({arrival_col}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    return " + ".join(
        [
            "0",
            *(
                f"int({arrival_col} > {literal(cutoff)} IS TRUE)"
                for cutoff in cutoffs[:-1]
            ),
        ]
    )
