"""Tests for the code Spark generates to serialize CSV records."""

import re

from tallyward.sinks.formats import csv_format

# The JVM does not JIT-compile methods with more bytecode than this; it only interprets them.
MAX_JIT_METHOD_BYTES = 8_000


def test_wide_row_codegen_stays_below_jit_limit(spark, capsys):
    text_exprs = [
        f"""IF(id = 0, concat('a,"', id + {i}), NULL) AS text_{i}""" for i in range(40)
    ]
    df = spark.range(2).selectExpr("id", *text_exprs)
    records_df = df.selectExpr(csv_format(df.schema).record)
    records_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
    quoted_fields = "".join(f',"a,""{i}"' for i in range(40))
    assert [record for (record,) in records_df.collect()] == [
        f"0{quoted_fields}\n",
        "1" + "," * 40 + "\n",
    ]
