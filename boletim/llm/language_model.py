"""A hierarchical Pitman-Yor language model, seated by Gibbs sampling.

A word sits in the restaurant of the two words before it.  Each table there sends a customer to
the restaurant of the one word before, whose tables send theirs to the restaurant of all words.
Each of its tables sends a customer to the restaurants of the word's spelling, whose contexts are the last five to no letters; a
context's restaurant passes its tables on to the parent it shares with others.
Predictions are averaged over the last samples.  Restaurants are tables, seated in tasks that hold
whole contexts; only those of one letter or none, at most 65,536 dishes, are seated in one place.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.housekeeping import drop_old_shuffles, tidy
from boletim.llm.language_id import remainder
from boletim.llm.words import mix

DISCOUNT, STRENGTH = 0.6, 1.0
BURN_IN, SAMPLES = 2, 2
FREQUENT = 1_000_000
DEPTH, DEEP_DISHES, CELLS = 5, 250_000, 200_000
BLOCK = 200_000
GROUP, SLICE = 1_000_000, 8_000_000
END = b""


def seat(customers: np.ndarray, fresh: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Sample the number of tables of each dish.

    ``fresh`` is the weight of a new table: (strength + discount * tables) times the parent's
    probability.  Customers come in growing blocks of an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        block = np.minimum(np.maximum(1, seated[open_] // 8), customers[open_] - seated[open_])
        sitting = np.maximum(seated[open_] - DISCOUNT * tables[open_], 1e-9)
        tables[open_] += draw.binomial(block, fresh[open_] / (fresh[open_] + sitting))
        seated[open_] += block
        open_ = open_[seated[open_] < customers[open_]]
    return tables


class Spelling:
    """Predictive probabilities of the spelling restaurants, from the deepest context up."""

    def __init__(self):
        self.levels: list[tuple] = []

    def probability(self, cells: np.ndarray) -> np.ndarray:
        """Probability of a letter after its context; a cell holds the context's letters, then the letter."""
        out = np.full(len(cells), 1 / 256)
        for keys, extra, rooms, backoff, width in self.levels:
            cell = cells & ((1 << width) - 1)
            out = out * _find(rooms, backoff, cell >> 8, 1.0) + _find(keys, extra, cell, 0.0)
        return out

    def reseat(self, cells: np.ndarray, customers: np.ndarray, depths: range, draw: np.random.Generator) -> tuple[Spelling, np.ndarray, np.ndarray]:
        """Seat the customers of ``depths``, deepest first, given the current parents' predictions.

        Also returns the dishes of the last depth and their tables, which are the next one's customers.
        """
        levels = []
        for depth in depths:
            width = 8 * (depth + 1)
            keys, at = np.unique(cells & ((1 << width) - 1), return_inverse=True)
            counts = np.bincount(at, customers, len(keys)).astype(np.int64)
            cells, customers = keys[counts > 0], counts[counts > 0]
            if not len(cells):
                break
            rooms, room = np.unique(cells >> 8, return_inverse=True)
            parent = Spelling()
            parent.levels = [level for level in self.levels if level[4] < width]
            dishes = np.bincount(room)
            tables = seat(customers, (STRENGTH + DISCOUNT * dishes[room]) * parent.probability(cells), draw)
            total = STRENGTH + np.bincount(room, customers)
            backoff = (STRENGTH + DISCOUNT * np.bincount(room, tables)) / total
            levels.append((cells, (customers - DISCOUNT * tables) / total[room], rooms, backoff, width))
            customers = tables
        out = Spelling()
        out.levels = [level for level in self.levels if level[4] <= 8 * depths[-1]] + levels[::-1]
        return out, cells, customers


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One cell for each letter and word end, and where each word begins."""
    gap = b" " * DEPTH
    letters = np.frombuffer(gap + b"".join([w + gap for w in words]), np.uint8).astype(np.int64)
    n = len(letters) - DEPTH
    cells = np.zeros(n, np.int64)
    for k in range(DEPTH + 1):
        cells = (cells << 8) | letters[k : k + n]
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    keep = np.ones(n, bool)
    for k in range(1, DEPTH):
        keep[starts + sizes + k] = False
    return cells[keep], np.cumsum(sizes + 1) - sizes - 1


def packed(values: np.ndarray) -> bytes:
    """Numbers of 64 bits or fewer, compressed byte by byte, since most are small."""
    if values.dtype == np.int64 and len(values) and -(2**31) <= values.min() and values.max() < 2**31:
        values = values.astype(np.int32)
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T)
    return np.array([len(values), width]).tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: str = "i") -> np.ndarray:
    size, width = np.frombuffer(data, np.int64, 2).tolist()
    raw = pa.decompress(memoryview(data)[16:], size * width, "zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, size).T).view(f"{kind}{width}").ravel()
    return values.astype(np.int64) if kind == "i" else values


def joined(column: pa.ChunkedArray, kind: str = "i") -> np.ndarray:
    """The numbers of all rows of packed numbers, one after the other."""
    return np.concatenate([unpacked(d.as_py(), kind) for d in column] or [np.empty(0, np.int64)])


def packed_words(words: bytes) -> bytes:
    """Words have no spaces, so that one space parts them."""
    return packed(np.frombuffer(words, np.uint8))


def unpacked_words(data: bytes) -> list[bytes]:
    return unpacked(data, "u").tobytes().split(b" ")


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, in ascending order of keys, and the number of every key in that order."""
    order = np.argsort(keys)
    ascending = keys[order]
    new = np.append(True, ascending[1:] != ascending[:-1])[: len(keys)]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return list(zip(cuts, cuts[1:], strict=False)) if len(values) else []


def split_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Distinct words of all texts, parted by spaces, the number of every word among them, and the words of each text.

    The words stand between ASCII white space, A-Z lower-cased; every text has the end mark after its last.
    """
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.if_else(pc.equal(pc.binary_length(bare), 0), "", pc.binary_join_element_wise(bare, "", " "))
    lists = pc.ascii_split_whitespace(ended)
    found = lists.flatten().dictionary_encode()
    tokens, size = found.indices.to_numpy(), len(found.dictionary)
    # Small numbers for frequent words take fewer bytes.
    order = np.argsort(-np.bincount(tokens, minlength=size))
    number = np.empty(size, np.int64)
    number[order] = np.arange(size)
    words = pa.LargeListArray.from_arrays([0, size], found.dictionary.take(pa.array(order)))
    return pc.binary_join(words, " ")[0].as_py().encode(), number[tokens], pc.list_value_length(lists).to_numpy().astype(np.int64)


def slice_texts(docs: DataFrame) -> DataFrame:
    """Rows of many texts each, with their words as numbers.

    ``words`` has the distinct words of the slice, ``tokens`` the number of every word of every text, and
    ``sizes`` the words of each text.
    """

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // SLICE
            for start, end in _runs(slices):
                part = batch.slice(start, end - start)
                words, tokens, sizes = split_words(part["text"])
                columns = [pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), part[k]) for k in ("doc_id", "train")]
                data = [packed(sizes), packed_words(words), packed(tokens)]
                yield pa.RecordBatch.from_arrays([part["slice"][:1], *columns, pa.array([len(tokens)]), *(pa.array([d], pa.binary()) for d in data)], ["slice", "doc_id", "train", "n", "sizes", "words", "tokens"])

    kinds = {k: docs.schema[k].dataType.simpleString() for k in ("doc_id", "train")}
    kind = f"slice long, doc_id array<{kinds['doc_id']}>, train array<{kinds['train']}>, n long, sizes binary, words binary, tokens binary"
    return docs.select("doc_id", "train", "text", F.monotonically_increasing_id().alias("slice")).mapInArrow(cut, kind)


def count_words(slices: DataFrame) -> DataFrame:
    """Every word with its count in the texts where ``train`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, train = unpacked_words(row["words"]), np.repeat(np.array(row["train"], bool), unpacked(row["sizes"]))
                seen = np.bincount(unpacked(row["tokens"])[train], minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array(hashed(words)), pa.array(words, pa.binary()), pa.array(seen)], ["key", "word", "c"])

    return slices.select("train", "sizes", "words", "tokens").mapInArrow(count, "key long, word binary, c long").groupBy("key", "word").agg(F.sum("c").alias("c"))


def cell_seater(short: Spelling, sweep: int) -> Callable[[pa.Table], pa.Table]:
    """Seats the contexts of two letters and more, given the shorter ones.

    The result has the logarithms of the probabilities that each block of words asked for; the row without a block
    has the customers sent to the shorter contexts and, under -1, the number of words that came.
    """

    def seat_cells(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        asked = [unpacked(d.as_py()) for d in table["cells"]]
        every = np.concatenate(asked)
        first, at = _numbered(every)
        cells = every[first]
        customers = np.bincount(at, joined(table["n"]), len(cells)).astype(np.int64)
        own, draw = short, np.random.default_rng([sweep, len(cells), int(cells[0])])
        for _ in range(BURN_IN + 1):
            own, dishes, sent = own.reseat(cells, customers, range(DEPTH, 1, -1), draw)
        logs = np.log(np.concatenate([own.probability(cells[k : k + DEEP_DISHES]) for k in range(0, len(cells), DEEP_DISHES)]))[at]
        ends = np.cumsum([len(a) for a in asked])
        ending = table["ending"][0].as_py()
        rows = [{"block": block, "ending": ending, "logs": packed(part)} for block, part in zip(table["block"].to_pylist(), np.split(logs, ends[:-1]), strict=True)]
        words = int(customers[cells & 0xFF == ord(" ")].sum())
        rows.append({"ending": ending, "sent": [{"cell": -1, "n": words}, *({"cell": c, "n": n} for c, n in zip((dishes & 0xFFFF).tolist(), sent.tolist(), strict=True))]})
        return pa.Table.from_pylist(rows, _SEATED)

    return seat_cells


_SEATED = pa.schema([("block", pa.int64()), ("ending", pa.int64()), ("logs", pa.binary()), ("sent", pa.list_(pa.struct([("cell", pa.int64()), ("n", pa.int64())])))])


def block_words(counts: DataFrame) -> DataFrame:
    """Rows of many words each; ``n_cells`` counts their distinct letters in context."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("key")
            held.clear()
            words = table["word"].to_pylist()
            data = [packed(table["key"].to_numpy()), packed_words(b" ".join(words)), packed(table["c"].to_numpy())]
            return pa.RecordBatch.from_arrays([table["key"][:1].combine_chunks(), pa.array([len(np.unique(spelled(words)[0]))]), *(pa.array([d], pa.binary()) for d in data)], ["block", "n_cells", "keys", "words", "c"])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield block()
        if held:
            yield block()

    return counts.select("key", "word", "c").mapInArrow(gather, "block long, n_cells long, keys binary, words binary, c binary")


def fit_words(counts: DataFrame) -> DataFrame:
    """Averaged probability ``p`` of every word without its context, from its customers ``c``.

    Blocks of words ask for the probabilities of their letters and send these their customers; tasks that hold all
    contexts with the same last two letters seat them and answer.
    """
    blocks = block_words(counts).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    endings = 1 + (blocks.agg(F.sum("n_cells")).first()[0] or 0) // CELLS

    def letters(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct cells by their ending, that ending, the number of each letter's cell, and where words begin."""
        cells, starts = spelled(unpacked_words(block["words"]))
        first, at = _numbered(cells)
        ending = (cells[first] >> 8 & 0xFFFF) % endings
        order = np.argsort(ending, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cells[first][order], ending[order], place[at], starts

    def spelling(answers: pa.Table, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
        logs = joined(answers.sort_by("ending")["logs"], "f")
        return np.maximum(np.exp(np.add.reduceat(logs[at], starts)), 1e-300)

    def asker(sweep: int, tables: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(block: pa.Table, answers: pa.Table) -> pa.Table:
            block = block.to_pylist()[0]
            cells, ending, at, starts = letters(block)
            sizes, customers = np.diff(starts, append=len(at)), unpacked(block["c"])
            # Letters are equally likely at first.
            base = spelling(answers, at, starts) if len(answers) else np.maximum(256.0**-sizes, 1e-300)
            sent = seat(customers, (STRENGTH + DISCOUNT * tables) * base, np.random.default_rng([sweep, len(sizes), int(customers.sum())]))
            sums = np.bincount(at, np.repeat(sent, sizes), len(cells)).astype(np.int64)
            rows = [{"block": block["block"], "ending": int(ending[a]), "cells": packed(cells[a:b]), "n": packed(sums[a:b])} for a, b in _runs(ending)]
            return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("ending", pa.int64()), ("cells", pa.binary()), ("n", pa.binary())]))

        return ask

    kind = "block long, ending long, logs binary, sent array<struct<cell:long,n:long>>"
    short, tables, totals, samples = Spelling(), distinct, [], []
    answers = blocks.where("false").select("block", F.col("block").alias("ending"), F.col("keys").alias("logs"))
    for sweep in range(BURN_IN + SAMPLES):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(asker(sweep, tables), "block long, ending long, cells binary, n binary")
        seated = asked.groupBy("ending").applyInArrow(cell_seater(short, sweep), kind).checkpoint()
        sent = seated.where("block is null").select(F.inline("sent")).groupBy("cell").agg(F.sum("n").alias("n")).toArrow().sort_by("cell")
        if not len(sent):
            break
        cells, customers = sent["cell"].to_numpy(), sent["n"].to_numpy()
        tables = int(customers[0])
        short, _, _ = short.reseat(cells[1:], customers[1:], range(1, -1, -1), np.random.default_rng(sweep))
        drop_old_shuffles(counts.sparkSession)
        answers = seated.where("block is not null").select("block", "ending", "logs")
        if sweep >= BURN_IN:
            samples.append(answers.withColumn("sample", F.lit(len(totals))))
            totals.append(tables)
    if not samples:
        return counts.select("key", F.lit(1.0).alias("p"))

    def predict(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = block.to_pylist()[0]
        _, _, at, starts = letters(block)
        customers, mean = unpacked(block["c"]), np.zeros(len(starts))
        for number, total in enumerate(totals):
            new = (STRENGTH + DISCOUNT * total) * spelling(answers.filter(pc.equal(answers["sample"], number)), at, starts)
            seats = seat(customers, new, np.random.default_rng([number, len(starts)]))
            mean += (customers - DISCOUNT * seats + new) / (STRENGTH + tokens) / len(totals)
        return pa.table({"key": unpacked(block["keys"]), "p": mean})

    return blocks.groupBy("block").cogroup(functools.reduce(DataFrame.unionByName, samples).groupBy("block")).applyInArrow(predict, "key long, p double")


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(mix(a.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64))


class Contexts:
    """Restaurants of the words after two known words and after the last of them.

    ``grams`` are the three columns of all runs of three words; ``train`` marks those that are
    customers.  All runs with the same middle word have to be there.
    """

    def __init__(self, grams: list[np.ndarray], train: np.ndarray):
        u, v, w = grams
        first, self.cell = _numbered(_pair(_pair(u, v).view(np.int64), w))
        self.customers = np.bincount(self.cell, train).astype(np.int64)
        u, v, w = u[first], v[first], w[first]
        self.room = _numbered(_pair(u, v))[1]
        first, self.parent = _numbered(_pair(v, w))
        self.parent_room = _numbered(v[first])[1]
        w = w[first]
        first, self.word = _numbered(w)
        self.words = w[first]

    def sweeps(self, p: np.ndarray, draw: np.random.Generator) -> Iterator[tuple[Callable[[], np.ndarray], np.ndarray]]:
        """Seat all customers again and again, given the probability of each of ``words`` without context.

        Yields each run's probability, to be called for before the next sweep, and the customers sent on for each word, for the last samples.
        """
        base = p[self.word]
        below = base
        tables = np.minimum(self.customers, 1)
        sent = np.minimum(np.bincount(self.parent, tables), 1)
        # A single customer has one table, whatever the weights.
        several = np.flatnonzero(self.customers > 1)
        room, parent, customers = self.room[several], self.parent[several], self.customers[several]
        for sweep in range(BURN_IN + SAMPLES):
            fresh = STRENGTH + DISCOUNT * np.bincount(self.room, tables)[room]
            tables[several] = seat(customers, np.maximum(fresh * below[parent], 1e-300), draw)
            arrived = np.bincount(self.parent, tables).astype(np.int64)
            met = np.flatnonzero(arrived > 1)
            fresh = STRENGTH + DISCOUNT * np.bincount(self.parent_room, sent)[self.parent_room[met]]
            sent = np.minimum(arrived, 1)
            sent[met] = seat(arrived[met], np.maximum(fresh * base[met], 1e-300), draw)
            below = _predicted(arrived, sent, self.parent_room, base)
            if sweep >= BURN_IN:
                yield lambda: _predicted(self.customers, tables, self.room, below[self.parent])[self.cell], np.bincount(self.word, sent).astype(np.int64)


def _predicted(customers: np.ndarray, tables: np.ndarray, room: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probability of each dish in its room, given its probability in the parent."""
    new = STRENGTH + DISCOUNT * np.bincount(room, tables)[room]
    return (customers - DISCOUNT * tables + new * parent) / (STRENGTH + np.bincount(room, customers)[room])


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Keys of the most frequent words, at most a million, which get short codes."""
    levels = counts.groupBy("c").agg(F.count("*").alias("n")).toArrow().sort_by([("c", "descending")])
    enough = levels["c"].to_numpy()[np.cumsum(levels["n"].to_numpy()) <= FREQUENT]
    found = counts.where(F.col("c") >= int(enough.min())).select("key", "c").toArrow() if len(enough) else None
    return found.sort_by([("c", "descending"), ("key", "ascending")])["key"].to_numpy() if found else np.zeros(1, np.int64)


def score_in_context(slices: DataFrame, counts: DataFrame, common: np.ndarray) -> DataFrame:
    """What each group of words adds to the texts of each slice.

    Runs of three words are dealt by their middle word, so that a task has the whole restaurants of its contexts
    and every occurrence of its middle words.  A word in ``common`` travels as its place there, others as their keys.
    Returns, by ``slice`` and ``group``, the texts ``row`` with their log10 probabilities ``score``, and the
    training counts ``c`` of the slice's words that fall to the group, by key.
    """
    groups = 1 + (slices.agg(F.sum("n")).first()[0] or 0) // GROUP
    ranked = np.argsort(common)
    end = hashed([END])[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                keys, w, sizes = hashed(unpacked_words(part["words"])), unpacked(part["tokens"]), unpacked(part["sizes"])
                at = ranked[np.minimum(np.searchsorted(common, keys, sorter=ranked), len(common) - 1)]
                codes = np.where(common[at] == keys, at, keys)
                # Every text ends with the end mark, which also stands before its first word.
                stop = int(np.flatnonzero(keys == end)[0])
                v = np.append(stop, w[:-1])
                u = np.where(v == stop, stop, np.append(stop, v[:-1]))
                row = np.repeat(2 * np.arange(len(sizes)) + np.array(part["train"], bool), sizes)
                by_group = np.lexsort((keys, keys % groups))
                place = np.empty(len(keys), np.int64)
                place[by_group] = np.arange(len(keys))
                order = np.sort(place[v] << 32 | np.arange(len(v))) & 0xFFFFFFFF
                group = (keys % groups)[v[order]]
                columns = {"u": codes[u[order]], "v": codes[v[order]], "w": codes[w[order]], "row": row[order]}
                out = [{"group": int(group[a]), "slice": part["slice"]} | {k: packed(x[a:b]) for k, x in columns.items()} for a, b in _runs(group)]
                yield pa.RecordBatch.from_pylist(out, _DEALT)

    kind = "group long, slice long, u binary, v binary, w binary, row binary"
    dealt = slices.select("slice", "train", "sizes", "words", "tokens").mapInArrow(deal, kind)

    def read(table: pa.Table) -> tuple[Contexts, np.ndarray, np.ndarray]:
        """The contexts, the keys of their words, and these words' order by group and key."""
        found = Contexts([joined(table[k]) for k in ("u", "v", "w")], joined(table["row"]) & 1)
        coded = (found.words >= 0) & (found.words < len(common))
        keys = np.where(coded, common[np.where(coded, found.words, 0)], found.words)
        return found, keys, np.lexsort((keys, keys % groups))

    def send(table: pa.Table) -> pa.Table:
        # The chain starts from the words' frequencies within the group.
        found, keys, order = read(table.sort_by("slice"))
        seen = np.bincount(found.word, np.bincount(found.parent, found.customers)) + 1
        *_, (_, sent) = found.sweeps(seen / seen.sum(), np.random.default_rng(len(keys)))
        keys, sent = keys[order], sent[order]
        own = table["group"][0].as_py()
        return pa.Table.from_pylist([{"group": own, "home": int(keys[a] % groups), "keys": packed(keys[a:b]), "n": packed(sent[a:b])} for a, b in _runs(keys % groups)], _SENT)

    sent = dealt.groupBy("group").applyInArrow(send, "group long, home long, keys binary, n binary").checkpoint()
    drop_old_shuffles(slices.sparkSession)

    def gather(table: pa.Table) -> pa.Table:
        keys = joined(table["keys"])
        first, at = _numbered(keys)
        return pa.table({"key": keys[first], "c": np.bincount(at, joined(table["n"])).astype(np.int64)})

    customers = sent.groupBy("home").applyInArrow(gather, "key long, c long")
    single = fit_words(counts.select("key", "word").join(customers, "key"))

    def answer(asked: pa.Table, single: pa.Table) -> pa.Table:
        single = single.sort_by("key")
        keys, p = single["key"].to_numpy(), single["p"].to_numpy()
        found = [packed(p[np.searchsorted(keys, unpacked(d.as_py()))]) for d in asked["keys"]]
        return pa.table({"group": asked["group"], "home": asked["home"], "p": pa.array(found, pa.binary())})

    home = F.pmod("key", F.lit(groups)).alias("home")
    known = sent.groupBy("home").cogroup(single.select("key", "p", home).groupBy("home")).applyInArrow(answer, "group long, home long, p binary").checkpoint()
    # Their files can go once nothing refers to them.
    del sent, customers, single, counts
    drop_old_shuffles(slices.sparkSession)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        table = table.sort_by("slice")
        found, keys, order = read(table)
        p = np.empty(len(keys))
        p[order] = joined(known.sort_by("home")["p"], "f")
        logs = np.log10(sum(chance() for chance, _ in found.sweeps(p, np.random.default_rng(len(keys)))) / SAMPLES)
        middle, row = joined(table["v"]), joined(table["row"])
        first, number = _numbered(middle)
        counts, out, start = np.bincount(number, row & 1, len(first)).astype(np.int64), [], 0
        for part in table.select(["group", "slice", "v"]).to_pylist():
            words = unpacked(part.pop("v"))
            stop = start + len(words)
            sums = np.bincount(row[start:stop] >> 1, logs[start:stop])
            rows = np.flatnonzero(sums)
            own = counts[number[start:stop][[a for a, _ in _runs(words)]]]
            # Differences and single precision halve what is sent; a sum of logarithms keeps seven digits.
            out.append(part | {"row": packed(np.diff(rows, prepend=0)), "score": packed(sums[rows].astype(np.float32)), "c": packed(own)})
            start = stop
        return pa.Table.from_pylist(out, _SCORED)

    return dealt.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(score, "group long, slice long, row binary, score binary, c binary")


_DEALT = pa.schema([("group", pa.int64()), ("slice", pa.int64()), *((k, pa.binary()) for k in ("u", "v", "w", "row"))])
_SENT = pa.schema([("group", pa.int64()), ("home", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])
_SCORED = pa.schema([("group", pa.int64()), ("slice", pa.int64()), *((k, pa.binary()) for k in ("row", "score", "c"))])


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under add-one word frequencies.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``train``, which marks the rows to learn
    from.  A text is its words and one end; null texts are empty.  Returns for each row ``doc_id``,
    ``train``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    slices = slice_texts(docs).checkpoint()
    counts = count_words(slices).checkpoint()
    drop_old_shuffles(docs.sparkSession)
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    scale = float(np.log10(tokens + distinct + 1))
    parts = score_in_context(slices, counts, frequent_words(counts))
    groups = 1 + (slices.agg(F.sum("n")).first()[0] or 0) // GROUP

    def total(texts: pa.Table, parts: pa.Table) -> pa.Table:
        part, parts = texts.to_pylist()[0], parts.sort_by("group")
        keys, sizes = hashed(unpacked_words(part["words"])), unpacked(part["sizes"])
        c = np.empty(len(keys), np.int64)
        c[np.lexsort((keys, keys % groups))] = joined(parts["c"])
        row, seen = np.repeat(np.arange(len(sizes)), sizes), c[unpacked(part["tokens"])]
        score = np.zeros(len(sizes))
        for rows, sums in zip(parts["row"], parts["score"], strict=True):
            score[np.cumsum(unpacked(rows.as_py()))] += unpacked(sums.as_py(), "f")
        return pa.table({
            "doc_id": texts["doc_id"].combine_chunks().flatten(), "train": texts["train"].combine_chunks().flatten(), "n_tokens": sizes,
            "n_known": np.bincount(row, seen > 0).astype(np.int64), "train_tokens": np.full(len(sizes), tokens),
            "base_score": np.bincount(row, np.log10(seen + 1) - scale), "score": score,
        })

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return slices.groupBy("slice").cogroup(parts.groupBy("slice")).applyInArrow(total, kind)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the held-out fold teaches nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(remainder(7) == 2, F.lit(False))
    scored = score_texts(docs.select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
