from panelkit.llm import conversations


def test_keeps_maximal_conversations(spark):
    # made up for the test: conversation 1 was logged after each turn as 2 and 3, and again as 4
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, i, r, t) for c, n in ((1, 3), (2, 1), (3, 2), (4, 3)) for i, (r, t) in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hello"), (5, 1, "assistant", "hi"), (5, 1, "assistant", "hi"), (None, 0, "user", "hi"), (6, None, None, "hi")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, position string")
    found = {r["conv_id"]: r for r in conversations.chat_texts(spark, df).collect()}
    assert set(found) == {1, 5, 6}
    assert found[1]["n_logged"] == 2 and found[1]["n_turns"] == 3 and found[5]["n_turns"] == 2
    assert found[1]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert conversations.chat_texts(spark, df.limit(0)).count() == 0
