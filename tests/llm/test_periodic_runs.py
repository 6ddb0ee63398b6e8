"""Periodic runs against a brute-force search, on texts made up for the tests."""

import hashlib
import random
import time

import pytest

from boletim.llm.periodic_runs import periodic_runs, run_digests


def all_runs(words):
    """Every run, by trying all periods from the shortest on."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    out = [None, "", " \n ", "a " * 11, "a\t" * 12, "  a a " * 9, "x " + "a b c d e f " * 2 + "y"]
    for k in range(400):
        size = pick.choice([12, 30, 100, 400])
        words = pick.choices([f"w{i}" for i in range(pick.choice([1, 2, 3, 50, 5000]))], k=size)
        for _ in range(pick.randrange(4)):
            a, b = sorted(pick.sample(range(size + 1), 2))
            p = pick.randrange(1, max(2, (b - a) // 2 + 1))
            words[a:b] = [words[a + i % p] for i in range(b - a)]
        out.append(pick.choice([" ", "\n"]).join(words))
    return out + out[-20:]


def test_runs_equal_a_brute_force_search(spark, texts):
    rows = [(k if k % 9 else None, t, k, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, text_key string").repartition(6)
    found = sorted((r.doc_id or -1, r.text, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect())
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        expected.append((doc_id or -1, collapsed(words, all_runs(words)), all_runs(words)))
    assert found == sorted(expected)


def test_digests_name_the_longest_run(spark):
    text = "a b " * 8 + "x " + "c d e f " * 4 + "y"
    rows = run_digests(periodic_runs(spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")))
    one, two, three = sorted(rows.collect())
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 16, 2, 8000, sha("0,16,2\n17,16,4\n"), sha("a b x c d e f y"))
    assert tuple(two) == (2, 0, None, None, None, None, sha(""), sha("no run"))
    assert three.collapsed_sha256 == sha("")


def test_a_long_text_takes_time_in_proportion(spark):
    text = "a " * 100_000 + "b " + " ".join(f"w{k % 30_000}" for k in range(100_000))
    began = time.time()
    (row,) = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(0, 100_000, 1), (100_001, 100_000, 30_000)]
    assert time.time() - began < 60


def test_an_empty_table_gives_no_rows(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
