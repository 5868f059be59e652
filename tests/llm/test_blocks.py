import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recallmill.llm import blocks
from recallmill.llm.blocks import Blocks
from tests.compare import rows
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize("many_blocks", [1, blocks.MANY_BLOCKS])
@pytest.mark.parametrize("block_bytes", [300, blocks.BLOCK_BYTES])
def test_each_block_receives_global_frequencies(
    spark, monkeypatch, many_blocks, block_bytes
):
    monkeypatch.setattr(blocks, "MANY_BLOCKS", many_blocks)
    rng = random.Random(15)
    doc_keys = [[0, *rng.choices(range(1, 3000), k=9)] for _ in range(200)] + [[]] * 40

    def extract_keys(block):
        return np.array(" ".join(block["text"].to_pylist()).split(), np.uint64)

    def lookup_counts(block, frequencies):
        keys = extract_keys(block)
        return pa.table({"key": keys.view(np.int64), "count": frequencies(keys)})

    doc_blocks = Blocks.of(
        make_documents_df(spark, [" ".join(map(str, keys)) for keys in doc_keys]),
        block_bytes,
    )
    counts_df = doc_blocks.apply_with_frequencies(
        extract_keys, lookup_counts, "key long, count int"
    )
    assert rows(counts_df.distinct()) == sorted(
        Counter(key for keys in doc_keys for key in keys).items()
    )


def test_duplicate_texts_ids_and_rows_do_not_skew_blocks(spark):
    input_rows = [(i, "copy", "web") for i in range(300)] + [
        (0, f"text {i}", "web") for i in range(300)
    ]
    doc_blocks = Blocks.of(
        make_documents_df(spark, input_rows + [(None, None, "web")] * 300),
        block_bytes=4000,
    )
    sizes_df = doc_blocks.apply(
        lambda block: pa.table({"rows": [block.num_rows]}), "rows long"
    )
    assert max(rows(sizes_df))[0] < 100
    keys_df = doc_blocks.apply(lambda block: block.select(["row_key"]), "row_key long")
    assert doc_blocks.for_every_row(keys_df).count() == 900
