import time

import numpy as np

from cranklog.llm.suffix_tree import DEPTH, distinct, gram_counts, grams


def test_grams_of_all_tasks_are_added_up_by_branch(spark):
    docs = spark.createDataFrame([(f"the cat sat on mat {i}",) for i in range(30)], "text string").repartition(3)
    counts = gram_counts(docs, 4)
    assert counts.count() == counts.select("branch").distinct().count()


def test_grams_hold_the_characters_before_within_a_text():
    texts = [b"the cat sat\n", b"\n", b"on\n", b"\n", b"a longer mat\n"]
    wanted = []
    for text in texts:
        for i, character in enumerate(text):
            before = (b"\n" + text[:i])[::-1][:DEPTH]
            wanted.append(int.from_bytes(before.ljust(7, b"\0") + bytes([character]), "big"))
    assert grams(np.frombuffer(b"".join(texts), np.uint8)).tolist() == wanted
    assert grams(np.frombuffer(b"\n", np.uint8)).tolist() == [10 << 56 | 10]


def test_finding_distinct_grams_takes_little_more_than_sorting():
    keys = np.random.default_rng(1).integers(0, 1 << 20, 4_000_000).astype(np.uint64) << np.uint64(40)
    times = [time.process_time()]
    for work in (np.sort, distinct):
        found = work(keys)
        times.append(time.process_time())
    assert np.array_equal(found, np.unique(keys))
    assert times[2] - times[1] < 5 * (times[1] - times[0])
