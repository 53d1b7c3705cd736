"""Tests that batching preserves totals and that Arrow batches of text are limited in size."""

from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from outlay.llm.batches import BATCH_BYTES, limit_batch_bytes, rebatch, split_words
from outlay.session import session_settings
from tests.helpers import collect_sorted_tuples
from tests.llm.support import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "texts", [[], ["", " "], [text or "" for text in EDGE_CASE_TEXTS]]
)
@pytest.mark.parametrize("size", [50, 1 << 20])
def test_blocks_include_each_word_occurrence_exactly_once(texts, size):
    byte_counts = np.zeros(len(texts))
    for block in split_words(pa.array(texts, pa.string())).blocks(size):
        lengths = pc.binary_length(block.distinct).to_numpy()
        assert lengths[:-1].sum() < size
        byte_counts += block.total(lengths)
    assert byte_counts.tolist() == [
        len(b"".join(text.encode().split())) for text in texts
    ]


@pytest.mark.parametrize("batch_rows", [1, 7, 500])
def test_rebatch_preserves_rows_and_yields_evenly_sized_batches(batch_rows):
    texts = pa.array([f"{i:04}" * 20_000 for i in range(300)])
    batches = (
        texts.slice(start, batch_rows) for start in range(0, len(texts), batch_rows)
    )
    *full_batches, last_batch = rebatch(batches, pa.concat_arrays)
    assert pa.concat_arrays([*full_batches, last_batch]) == texts
    assert full_batches and all(
        8 << 20 <= batch.nbytes < 11 << 20 for batch in full_batches
    )


def test_all_arrow_udf_modules_limit_batch_bytes():
    sources = [
        file.read_text()
        for file in files("outlay.llm").iterdir()
        if file.suffix == ".py"
    ]
    udf_sources = [code for code in sources if "arrow_udf" in code or "InArrow" in code]
    assert len(udf_sources) > 8 and all(
        "limit_batch_bytes(" in code for code in udf_sources
    )


def test_limits_arrow_batch_size_for_long_texts(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    spark.conf.unset(BATCH_BYTES)
    limit_batch_bytes(spark)
    texts_df = spark.range(100, 200, numPartitions=1).selectExpr(
        "repeat(string(id), 70000) AS text"
    )
    sizes = [
        size for (size,) in collect_sorted_tuples(texts_df.select(batch_bytes("text")))
    ]
    assert len(sizes) == 100 and max(sizes) < 3 << 20


def test_preserves_existing_session_batch_limit(spark):
    with session_settings(spark, {BATCH_BYTES: 1234567}):
        limit_batch_bytes(spark)
        assert spark.conf.get(BATCH_BYTES) == "1234567"
