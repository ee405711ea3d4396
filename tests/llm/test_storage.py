"""Stored intermediate tables."""

from __future__ import annotations

import pyarrow as pa

from litsearch.llm.storage import BATCH_BYTES, BATCH_BYTES_CONF, stored


def test_rows_go_to_python_in_small_batches(spark):
    before = spark.conf.get(BATCH_BYTES_CONF)
    rows = spark.range(0, 24, 1, 1).selectExpr("repeat('a', 1000000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "bytes": [batch.nbytes]})

    found = stored(rows.mapInArrow(sizes, "rows long, bytes long"), "batch-sizes").collect()
    assert sum(row.rows for row in found) == 24
    assert max(row.bytes for row in found) < 2 * BATCH_BYTES
    assert spark.conf.get(BATCH_BYTES_CONF) == before
