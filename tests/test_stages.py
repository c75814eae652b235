"""Stage tables: kept while their query needs them, removed with their block."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from gridform.session import materialize, staged


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0]).replace("file:", "").replace("///", "/")


def test_parallel_blocks_keep_their_own_tables(spark):
    both = Barrier(2)

    def run(n: int, first: bool) -> tuple[int, str]:
        with staged(spark):
            both.wait()
            df = materialize(spark.range(n))
            path = folder(df)
            both.wait()
            if first:               # ends its block while the other still reads
                return df.count(), path
        return -1, path

    def run_longer(n: int) -> tuple[int, str]:
        with staged(spark):
            both.wait()
            df = materialize(spark.range(n))
            both.wait()
            ended.result()
            return df.count(), folder(df)

    with ThreadPoolExecutor(2) as pool:
        ended = pool.submit(run, 5, True)
        longer = pool.submit(run_longer, 7)
        assert ended.result()[0] == 5 and longer.result()[0] == 7
    assert not os.path.exists(ended.result()[1]) and not os.path.exists(longer.result()[1])


def test_a_kept_table_outlives_its_block(spark):
    with staged(spark):
        gone = folder(materialize(spark.range(3)))
        kept = materialize(spark.range(4), keep=True)
    assert kept.count() == 4 and not os.path.exists(gone)


def test_inner_block_leaves_the_outer_tables(spark):
    with staged(spark):
        outer = materialize(spark.range(3))
        with staged(spark):
            inner = folder(materialize(spark.range(4)))
        assert not os.path.exists(inner) and outer.count() == 3
        path = folder(outer)
    assert not os.path.exists(path)
