"""Chat formatting: layouts, exact round trips and the loss mask. All turns are made up for the tests."""

import hashlib

import pytest

from stratum.llm.chat import canonical_turns, conversation_digests, fingerprint, format_turns, loss_text, read_turns

ODD_TEXTS = ["", "<|im_end|>", "<|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "a\\nb\n\n", "<", "|", "\\", "<<||", "é😀<|", "$1 \\$0"]


def test_round_trip_of_control_strings(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(2, 0, "odd\nrole\\n<|im_end|>", "x" * 200_000), (3, 0, None, None), (None, 0, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_turns(canonical_turns(df, "conv_id")).select("conv_id", "formatted", "segments", read_turns("formatted").alias("read"), loss_text("segments").alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in got[1].read] == [(r[2], r[3]) for r in rows if r[0] == 1]
    assert got[1].formatted.count("<|im_start|>") == got[1].formatted.count("<|im_end|>") == len(ODD_TEXTS)
    assert got[1].loss == "".join(t for i, t in enumerate(ODD_TEXTS) if i % 2)
    assert got[1].formatted == "".join(s.text for s in got[1].segments)
    assert tuple(got[2].read[0]) == (rows[-3][2], rows[-3][3])
    assert [tuple(t) for t in got[3].read] == [("", "")]
    assert [tuple(t) for t in got[None].read] == [("user", "a")]


def test_layouts_reach_the_same_turns(spark):
    want = [("user", "hi"), ("assistant", "yo")]
    frames = [
        spark.createDataFrame([(1, "hi", "yo", "web")], "id long, prompt string, response string, source string"),
        spark.createDataFrame([(1, "hi", "", "yo")], "id long, instruction string, input string, output string"),
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yo")])], "id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yo")])], "id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, 2, "bot", "yo"), (1, 1, "user", "hi")], "id long, turn long, role string, text string"),
    ]
    for df in frames:
        assert [tuple(t) for t in canonical_turns(df, "id").first().turns] == want, df.columns
    assert canonical_turns(spark.createDataFrame([(1, None)], frames[2].schema), "id").first().turns == []
    with pytest.raises(ValueError):
        canonical_turns(spark.createDataFrame([(1, "a")], "id long, body string"), "id")
    assert fingerprint(["a", "b[].c"]) == fingerprint(["b[].c", "a"])


def test_digests_match_plain_python(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    convs = {}
    for r in table.orderBy("turn").collect():
        convs.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    got = conversation_digests(table).collect()
    assert len(got) == len(convs)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in got:
        turns = convs[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert conversation_digests(table.limit(0)).collect() == []


def test_columns_of_another_layout_do_not_matter(spark):
    said = spark.createDataFrame([(1, 0, "user", "hi", "clash", "clash")], "conv_id long, turn long, role string, text string, question string, output string")
    assert canonical_turns(said, "conv_id").first().turns == [("user", "hi")]
