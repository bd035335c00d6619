import tracemalloc

import pyarrow as pa

from cranklog.llm.quality import features
from cranklog.llm.textscan import blocks


def test_many_texts_are_described_in_little_memory():
    texts = pa.array(["plain words of a text " * 90 + "\n"] * 4000)
    tracemalloc.start()
    try:
        rows = sum(len(features(block)) for block in blocks(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 4000
    assert peak < 150e6, peak
