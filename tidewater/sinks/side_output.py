"""Writing a main output and its side output from one pass over the input.

Both outputs derive from the same rows; the input of each batch is persisted
once, both writes read it, and it is released afterwards.  For a stream,
``side_output_batch_writer`` does the same per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_main_and_side(
    df: DataFrame,
    side: Callable[[DataFrame], DataFrame],
    main_path: str,
    side_path: str,
    fmt: str = "parquet",
    mode: str = "append",
) -> None:
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df.write.format(fmt).mode(mode).save(main_path)
        side(df).write.format(fmt).mode(mode).save(side_path)
    finally:
        df.unpersist()


def side_output_batch_writer(side: Callable[[DataFrame], DataFrame], main_path: str, side_path: str, fmt: str = "parquet"):
    """``foreachBatch`` function writing each micro-batch to both outputs.

    Output folders are partitioned by batch id and overwritten per batch, so a
    replayed micro-batch rewrites the same files instead of adding copies.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_main_and_side(
            batch_df, side, f"{main_path}/batch={batch_id}", f"{side_path}/batch={batch_id}", fmt, mode="overwrite"
        )

    return write
