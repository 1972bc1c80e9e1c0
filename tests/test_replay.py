"""Test that replay folds only the writes whose outcome cannot be determined from a running maximum."""

from itertools import product
from unittest import mock

from lectern.grades import replay
from tests.store_model import Store, Write
from tests.support import assert_same_rows, create_df


def test_replay_matches_model_on_all_short_histories_and_folds_few_writes(spark):
    histories = enumerate(product(product(["SET", "DELETE"], [1, 2, 3]), repeat=5))
    log = [
        Write(op, key, "A", ts, 5 * key + n)
        for key, history in histories
        for n, (op, ts) in enumerate(history)
    ]
    writes_df = create_df(
        spark, "op string, key int, grade string, clock bigint, n int", log
    )
    with mock.patch.object(replay, "_chunks", wraps=replay._chunks) as chunks_spy:
        replayed_df = replay.replay_newer_wins(writes_df, ["key"], ["n"])
    assert_same_rows(
        replayed_df.where("applied").drop("applied"), Store(None).merge(log).log
    )
    assert chunks_spy.call_args.args[0].segmented.count() < 0.4 * len(log)
