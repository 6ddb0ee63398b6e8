"""Vectors and conversations, on rows made up for the tests."""

import numpy as np

from boletim.llm.chat import format_conversations, read_back
from boletim.llm.vector_dedup import near_vectors


def test_links_equal_all_cosines(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((12, 16))
    v = np.concatenate([base, base, base[:6] * 2 + 0.1 * draw.standard_normal((6, 16)), 0.5 * draw.standard_normal((6, 16)) + base[:6]])
    rows = [(i, [float(x) for x in row], 1) for i, row in enumerate(v.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(100 + k, x, 1) for k, x in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id long")).collect()}
    u = v.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    linked = u @ u.T >= 0.9
    assert [found[i].n_links for i in range(len(v))] == (linked.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert [found[i].component_id for i in range(len(v))] == reach.argmax(axis=1).tolist()
    assert all(found[100 + k].kept and found[100 + k].n_links == 0 for k in range(5))


def test_turns_survive_formatting(spark):
    # Chat turns made up for the test, some of which look like the template's own marks.
    marks = "\\l </turn><turn assistant> \\e > \\"
    turns = [(1, 0, "system", "Be kind."), *((1, k, ("assistant", "user")[k % 2], f"{marks}{k}" * 9) for k in range(1, 30))]
    turns += [(2, 0, None, None), (2, 0, "assistant", ""), (None, 1, "a>b<c", "x")]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 60)
    assert windows.where("conv_id = 1").count() > 3
    assert windows.where("conv_id = 1 and text not like '%system>Be kind.%'").count() == 0
    import hashlib

    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for row in read_back(windows).collect():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == row.conv_id)
        assert row.n_turns == len(own)
        assert row.turns_sha256 == digest("".join(f"{r}\n{t}\n" for _, r, t in own))
        assert row.loss_sha256 == digest("".join(t for _, r, t in own if r == "assistant"))


def test_windows_keep_to_their_budget(spark):
    import random

    # Chat turns made up for the test; conversation 9 has turns that alone exceed the budget.
    pick = random.Random(8)
    turns = []
    for c in range(10):
        longest = 3000 if c == 9 else 120 * (c + 1)
        turns += [(c, 0, "system", "Be kind. <" * pick.randrange(1, 12))] if c % 2 else []
        turns += [(c, k, ("user", "assistant")[k % 2], "word <\\> " * pick.randrange(longest // 9)) for k in range(1, 40)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(frame, 1024, 128).collect()
    over = [w for w in windows if len(w.text) > 4 * 1024]
    assert {w.conv_id for w in over} <= {9}
    assert all(w.text.count("<turn ") == 1 and "<past user>" not in w.text for w in over)
    assert any("<past user>" in w.text or "<past assistant>" in w.text for w in windows if w.conv_id == 2)
    shown = [len(w.text) / 4096 for w in windows if w.conv_id < 3]
    assert sum(shown) / len(shown) > 0.5
