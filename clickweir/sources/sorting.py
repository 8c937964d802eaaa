"""Sort rows for output files that are too large for a single task to sort in memory."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from clickweir.session import choose_num_partitions

_FILE_INDEX_COL = "_file"


def repartition_and_sort_by_file(
    rows: DataFrame, num_files: int, file_index: Column, sort_col: str
) -> DataFrame:
    """Repartition into one partition per zero-based `file_index`, sorted by the bigint column `sort_col`.

    A row takes about 15x more space during a sort than on disk. Large inputs are therefore sorted in small range
    partitions and serialized into compressed Arrow blocks. Each file's task then only sorts its blocks and
    deserializes them one at a time.
    """
    num_partitions = choose_num_partitions(rows.sparkSession, rows.count())
    if num_partitions == 1:
        return rows.repartitionById(num_files, file_index).sortWithinPartitions(
            sort_col
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in pc.unique(batch[_FILE_INDEX_COL]):
                block = batch.filter(
                    pc.equal(batch[_FILE_INDEX_COL], index)
                ).drop_columns(_FILE_INDEX_COL)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    block.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as writer:
                    writer.write_batch(block)
                bounds = {"first": [block[sort_col][0]], "last": [block[sort_col][-1]]}
                yield pa.record_batch(
                    {"file": [index], **bounds, "block": [sink.getvalue().to_pybytes()]}
                )

    def deserialize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pa.ipc.open_stream(block.as_py())

    sorted_ranges = (
        rows.withColumn(_FILE_INDEX_COL, file_index)
        .repartitionByRange(num_partitions, _FILE_INDEX_COL, sort_col)
        .sortWithinPartitions(_FILE_INDEX_COL, sort_col)
    )
    blocks = sorted_ranges.mapInArrow(
        serialize_blocks, "file int, first bigint, last bigint, block binary"
    )
    return (
        blocks.repartitionById(num_files, "file")
        .sortWithinPartitions("first", "last")
        .mapInArrow(deserialize_blocks, rows.schema)
    )
