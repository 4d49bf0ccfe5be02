"""Named views, table streams and printed results."""

from __future__ import annotations

import pandas as pd

from tidewater.sinks.console import print_rows, print_stream
from tidewater.sources.tables import register_table, stream_table


def test_table_as_view_stream_and_print(spark, tmp_path, capsys):
    folder = tmp_path / "temperatures.parquet"
    spark.createDataFrame(pd.DataFrame({"sensor": ["a", "b"], "temp": [1.5, 2.5]})).write.parquet(str(folder))
    register_table(spark, str(tmp_path), "temperatures", "current_temperatures")
    warm = spark.sql("SELECT sensor FROM current_temperatures WHERE temp > 2")
    assert [r["sensor"] for r in warm.collect()] == ["b"]
    print_rows(warm, "warm")
    assert "|warm |b     |" in capsys.readouterr().out

    query = print_stream(stream_table(spark, str(tmp_path), "temperatures", files_per_trigger=1), str(tmp_path / "state"), "all")
    query.processAllAvailable()
    rows = sum(p["numInputRows"] for p in query.recentProgress)
    query.stop()
    assert rows == 2
