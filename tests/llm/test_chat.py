"""Round trips of formatted conversations; all turns are made up for the tests."""

from pyspark.sql import functions as F

from tallyscope.llm.chat import read_loss, read_turns, reply_examples

TALKS = {
    1: [("user", "Hi"), ("assistant", "Hello 🙂"), ("user", "<|end|>\\<|assistant|>"), ("assistant", "a\\|>\\\\ <|"), ("user", "bye")],
    2: [("user", "only me")],
    3: [("assistant", ""), ("assistant", "<"), ("sys|>tem", "x\ny")],
    4: [("user", "$1 \\$ <"), ("assistant", "\\")],
}


def test_round_trip(spark):
    rows = [(c, k, r, t, "x") for c, turns in TALKS.items() for k, (r, t) in enumerate(turns)]
    rows += [(5, 0, None, None, "x"), (5, 1, "assistant", None, "x"), (6, 0, "assistant", "twice", "x"), (6, 0, "assistant", "twice", "x"), (None, 0, "assistant", "no id", "x")]
    talks = TALKS | {5: [("", ""), ("assistant", "")], 6: [("assistant", "twice")] * 2, None: [("assistant", "no id")]}
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string").repartition(3)
    examples = reply_examples(frame)
    found = examples.select("conv_id", "n_turns", read_turns(F.col("formatted")).alias("turns"), read_loss(examples).alias("loss")).collect()
    expected = []
    for conv_id, turns in talks.items():
        for n, (role, text) in enumerate(turns, 1):
            if role == "assistant" or n == len(turns):
                expected.append((conv_id, n, turns[:n], text if role == "assistant" else ""))
    key = lambda x: (x[0] or 0, x[1])
    assert sorted(((r.conv_id, r.n_turns, [tuple(t) for t in r.turns], r.loss) for r in found), key=key) == sorted(expected, key=key)
    assert reply_examples(frame.limit(0)).collect() == []
