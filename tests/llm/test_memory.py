import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyward.llm.columns import with_arrow_columns
from tallyward.llm.jaccard import drop_near_duplicates
from tallyward.llm.memory import BATCH_BYTES, limit_batches
from tallyward.llm.periodic import find_periodic_runs
from tests.builders import session_settings
from tests.llm.corpora import table

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("session_limit", [64 * 2**20, 2**20])
def test_arrow_batches_respect_size_limit_without_truncating_texts(
    spark, request, session_limit
):
    def measure_batch(texts):
        return [
            pa.array([len(text) for text in texts.to_pylist()]),
            pa.repeat(texts.nbytes, len(texts)),
        ]

    request.addfinalizer(lambda: spark.conf.unset(MAX_BATCH_BYTES_CONF))
    spark.conf.set(MAX_BATCH_BYTES_CONF, session_limit)
    limit_batches(spark)
    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes_df = with_arrow_columns(
        texts_df,
        F.col("text"),
        lambda: measure_batch,
        "size bigint, batch bigint",
        slice_size=2**30,
    )
    total_chars, max_batch_bytes = sizes_df.agg(F.sum("size"), F.max("batch")).first()
    assert total_chars == 2000 * 10000
    assert max_batch_bytes < 1.1 * min(session_limit, BATCH_BYTES)


def test_operators_do_not_modify_session_config(spark, monkeypatch):
    with session_settings(
        spark, {MAX_BATCH_BYTES_CONF: "64m"}
    ), monkeypatch.context() as patched:
        patched.setattr(
            type(spark.conf),
            "set",
            lambda _, name, value: pytest.fail(f"{name} was set to {value}."),
        )
        docs_df = table(spark, [(1, "said twice"), (2, "said twice")])
        assert [
            row.doc_id
            for row in find_periodic_runs(drop_near_duplicates(docs_df)).collect()
        ] == [1]
