"""Masked pseudo-likelihood of documents under a bidirectional window network.

Every word is predicted from the two words on each side of it, and a document's
score is the sum of these log-probabilities. The vocabulary is counted over all
documents. Laid end to end by falling count, each word as long as its count, the
words tile a line; halving that line again and again gives a tree in which a word
has a place as high up as it is frequent. The network predicts one of the line's
64 parts, the class, and then each turn down to the word. Where a part holds
fewer than `LEAST` occurrences there is too little to learn from: its words share
a context vector, and their counts tell them apart.

Documents are packed into blocks with a vocabulary of their own, and only the
vectors that a block needs are sent to it. Each block trains a copy from the
same start, and every vector is averaged over the blocks that use it. The copies
take more room than the texts, so a large corpus goes through in `WAVES` parts:
the copies of a part are summed up before the next one is trained, and a part is
scored before the next one is sent its vectors. What reaches the driver is one row
for each distinct count, of which a corpus of n words has at most the square root
of 2n.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved, shuffles_dropped
from strata.operators.ordering import global_row_number

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
LEAST_BITS = 8
LEAST = 1 << LEAST_BITS
STEP = 4_096  # words in a training or scoring step
BLOCK = 2_000_000  # words after which a block is closed
WAVES = 6  # parts of the corpus whose copies are held at different times
SHELF_BITS = 12
SHELF = 1 << SHELF_BITS  # vectors with neighbouring keys travel together, those of up to so many keys in one row
SHARED = len(OFFSETS) * HIDDEN + CLASSES + CLASSES // HIDDEN + 1  # vectors that every block uses


class WordTree:
    """Places of words on the line. `bases` has the start of each group of words
    with the same count, `counts` that count, in falling order."""

    def __init__(self, bases: np.ndarray, counts: np.ndarray, total: int):
        self.bases, self.counts, self.total = bases, counts, total
        self.bits = max(CLASS_BITS, int(total - 1).bit_length())
        self.top = self.bits - CLASS_BITS  # a class is 2 ** top long
        edges = self.before(np.arange(CLASSES + 1) << self.top)
        self.class_odds = np.log(np.maximum(np.diff(edges), 1e-30) / total).astype(np.float32)

    def group(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bases, at, "right") - 1

    def before(self, at: np.ndarray) -> np.ndarray:
        """Occurrences of all words that start before `at`."""
        at = np.minimum(at, self.total)
        g = self.group(at)
        return self.bases[g] - (self.bases[g] - at) // self.counts[g] * self.counts[g]

    def ends(self, starts: np.ndarray):
        """For words by their starts: key of the context vector, log-share that counts
        decide, and the level at which their turns end. Words with the same key have the same turns."""
        count = self.counts[self.group(starts)]
        leaf = np.minimum(np.maximum(np.frexp(count.astype(float))[1] - 1, LEAST_BITS), self.bits)
        key = (np.int64(1) << (self.bits - leaf)) + (starts >> leaf)
        low = np.minimum(leaf, self.top)
        return key, np.log(count / (self.before(((starts >> low) + 1) << low) - self.before(starts >> low << low))), low

    def paths(self, starts: np.ndarray):
        """For words by their starts: class, key of the context vector, log-share
        that counts decide, and the turns (word, node key, right or left, log-odds by count)."""
        key, share, low = self.ends(starts)
        turns = []
        for level in range(self.top, 0, -1):
            word = np.flatnonzero(low < level)
            if not len(word):
                continue
            node, inverse = np.unique(starts[word] >> level, return_inverse=True)
            a, b, c = (self.before((2 * node + k) << (level - 1)) for k in range(3))
            real = ((b > a) & (c > b))[inverse]  # with an empty half there is no choice
            odds = np.log(np.maximum(c - b, 1) / np.maximum(b - a, 1))[inverse]
            node = (np.int64(1) << (self.bits - level)) + node[inverse]
            right = (starts[word] >> (level - 1)) & 1
            # a block has millions of turns, so they are held in few bytes
            turns.append([x[real].astype(kind) for x, kind in ((word, np.int32), (node, np.int64), (right, np.int8), (odds, np.float32))])
        turns = [np.concatenate(x) for x in zip(*turns)] if turns else [np.zeros(0, np.int64)] * 4
        order = np.argsort(turns[0], kind="stable").astype(np.int32)
        for i in range(4):
            turns[i] = turns[i][order]
        return starts >> self.top, key, share, turns


def first_vectors(keys: np.ndarray) -> np.ndarray:
    """The same random vector for a key wherever it is made, between -1 and 1."""
    x = (keys.astype(np.uint64)[:, None] * np.uint64(HIDDEN) + np.arange(HIDDEN, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x >> np.uint64(40)).astype(np.float32) / (1 << 23) - 1)


class BlockNetwork:
    """The part of the network that one block's words need: `vectors` by `keys`.
    The first `SHARED` are the weights of the neighbours' places, of the classes
    with their biases, and the vector beyond a document's ends; the rest are
    context vectors of words and vectors of turns."""

    def __init__(self, tree: WordTree, starts: np.ndarray):
        self.tree = tree
        keys, self.share, _ = tree.ends(starts)
        # most words are rare and share their turns, which are held once: `path` has each word's
        _, one, self.path = np.unique(keys, return_index=True, return_inverse=True)
        self.classes, context, _, (word, node, right, self.odds) = tree.paths(starts[one])
        self.right = right
        used = np.sort(np.concatenate([context, node]))
        used = used[np.flatnonzero(np.diff(used, prepend=-1))]
        self.keys = np.concatenate([-1 - np.arange(SHARED), used])
        self.context, self.node = ((np.searchsorted(used, x) + SHARED).astype(np.int32) for x in (context, node))
        self.turns = np.bincount(word, minlength=len(one))
        self.first = np.cumsum(self.turns) - self.turns
        self.rank = np.argsort(np.argsort(-self.turns, kind="stable"))
        self.vectors = first_vectors(self.keys)
        self.vectors[self.node] = 0
        self.vectors[:SHARED] *= 0.4
        self.vectors[SHARED - 1 - CLASSES // HIDDEN:SHARED - 1] = 0
        self.squares = np.ones(len(self.keys), np.float32)
        self.change, self.changed = np.zeros(self.vectors.shape, np.float32), np.zeros(len(self.keys), bool)
        self.squares_shared = np.full((SHARED, HIDDEN), 1e-4, np.float32)
        a, b = len(OFFSETS) * HIDDEN, len(OFFSETS) * HIDDEN + CLASSES
        self.mix = self.vectors[:a].reshape(len(OFFSETS), HIDDEN, HIDDEN)
        self.out, self.bias = self.vectors[a:b], self.vectors[b:SHARED - 1].reshape(-1)

    def load(self, keys: np.ndarray, vectors: np.ndarray) -> None:
        """Take over some of the vectors."""
        self.vectors[np.where(keys < 0, -1 - keys, SHARED + np.searchsorted(self.keys[SHARED:], keys))] = vectors

    def step(self, words: np.ndarray, doc: np.ndarray, a: int, b: int, rate: float = 0.0) -> np.ndarray | None:
        """Log-probabilities of the words from `a` to `b`; with a `rate`, learns from them instead."""
        low, high = max(0, a + OFFSETS[0]), min(len(words), b + OFFSETS[-1])
        near = np.append(self.context[self.path[words[low:high]]], SHARED - 1)
        x, at, target = self.vectors.take(near, axis=0), np.arange(a, b), self.path[words[a:b]]
        hidden, places = np.zeros((b - a, HIDDEN), np.float32), []
        for j, o in enumerate(OFFSETS):
            there = np.clip(at + o, 0, len(words) - 1)
            place = np.where((there == at + o) & (doc[there] == doc[at]), there - low, high - low)
            hidden += (x @ self.mix[j]).take(place, axis=0)
            places.append(place)
        np.tanh(hidden, out=hidden)
        p = hidden @ self.out.T + (self.bias + self.tree.class_odds)
        p -= p.max(axis=1, keepdims=True)
        np.maximum(p, -60, out=p)  # next to nothing, but far from the subnormal numbers, which are slow to multiply
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        row, kind = np.arange(b - a), self.classes[target]
        if rate:
            p[row, kind] -= 1
            back = p @ self.out
        else:
            result = self.share[words[a:b]] + np.log(np.maximum(p[row, kind], 1e-30))

        # with the longest paths in front, the words that still have a turn to take are a slice,
        # and most of those that take the same one are neighbours
        turns = self.turns[target]
        order = np.argsort(self.rank[target])
        first, h, chance, pull = self.first[target[order]], hidden[order], np.zeros(b - a), np.zeros_like(hidden)
        for k, left in enumerate(len(turns) - np.cumsum(np.bincount(turns))[:-1]):
            turn = first[:left] + k
            node, right = self.node[turn], self.right[turn].astype(np.float32)
            u = self.vectors.take(node, axis=0)
            z = np.einsum("ij,ij->i", u, h[:left]) + self.odds[turn]
            against = np.exp(np.minimum((1 - 2 * right) * z, 80))
            if not rate:
                chance[:left] -= np.log1p(against)
            else:
                wrong = ((1 - 2 * right) * (against / (1 + against)))[:, None]
                pull[:left] += wrong * u
                self._pull(node, wrong * h[:left])
        if not rate:
            result[order] += chance
            return result

        back[order] += pull
        back *= 1 - hidden * hidden
        shared, dx = np.zeros((SHARED, HIDDEN), np.float32), np.zeros_like(x)
        for j, place in enumerate(places):
            moved = np.zeros_like(x)
            moved[place] = back
            moved[-1] = back[place == high - low].sum(axis=0)  # the only place that several words share
            shared[j * HIDDEN:(j + 1) * HIDDEN] = x.T @ moved
            dx += moved @ self.mix[j].T
        first = len(OFFSETS) * HIDDEN
        shared[first:first + CLASSES] = p.T @ hidden
        shared[first + CLASSES:-1] = (np.ones(b - a, np.float32) @ p).reshape(-1, HIDDEN)
        shared[-1] = dx[-1]
        shared /= b - a
        self._pull(near[:-1], dx[:-1])
        self._learn(rate)
        self.squares_shared += shared * shared
        self.vectors[:SHARED] -= 0.5 * rate * shared / np.sqrt(self.squares_shared)

    def _pull(self, rows: np.ndarray, change: np.ndarray) -> None:
        """Note a change for each of `rows`, which may recur."""
        self.changed[rows] = True
        np.add.at(self.change.reshape(-1), (rows[:, None] * HIDDEN + np.arange(HIDDEN)).ravel(), change.ravel())

    def _learn(self, rate: float) -> None:
        rows = np.flatnonzero(self.changed)
        change = self.change.take(rows, axis=0)
        self.changed[rows], self.change[rows] = False, 0
        squares = self.squares[rows] + np.einsum("ij,ij->i", change, change) / HIDDEN
        self.squares[rows] = squares
        change *= (rate / np.sqrt(squares))[:, None]
        self.vectors[rows] = self.vectors.take(rows, axis=0) - change

    def uses(self, words: np.ndarray) -> np.ndarray:
        """How often the block's words use each vector."""
        n = np.bincount(self.path[words], minlength=len(self.turns))
        used = np.bincount(self.context, n, len(self.keys)) + np.bincount(self.node, np.repeat(n, self.turns), len(self.keys))
        used[:SHARED] = len(words)
        return used


def _to_bytes(numbers: np.ndarray, kind: type) -> bytes:
    """All lowest bytes, then all second ones and so on: small numbers compress well that way."""
    return numbers.astype(kind, copy=False).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _from_bytes(value: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _vectors(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.float32).reshape(-1, HIDDEN)


def _packed(batches):
    """One row for each block: its documents' ids and sizes, all words as places
    among the distinct ones, and these with their counts. Numbers are kept as
    bytes, which Spark moves as a whole and not one by one."""
    names, made, held, size = ["block", "wave", "ids", "sizes", "words", "vocabulary", "counts"], 0, [], 0

    def block():
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table.column(1)
        sizes = pa.concat_arrays([c.value_lengths() for c in lists.chunks]).fill_null(0)
        coded = pa.concat_arrays([c.flatten() for c in lists.chunks]).dictionary_encode()
        places = coded.indices.to_numpy()
        counts = np.bincount(places, minlength=len(coded.dictionary))
        ids = pa.concat_arrays(table.column(0).chunks)
        numbers = [(sizes.to_numpy(), np.int32), (places, np.int32), (coded.dictionary.to_numpy(), np.int64), (counts, np.int64)]
        task = TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays([
            pa.array([(task << 32) + made], pa.int64()), pa.array([(task + made) % WAVES], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            *(pa.array([_to_bytes(x, kind)], pa.binary()) for x, kind in numbers)], names)

    for batch in batches:
        upto = np.cumsum(batch.column(1).value_lengths().fill_null(0).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = upto[at - 1] if at else 0
            end = min(batch.num_rows, int(np.searchsorted(upto, before + BLOCK - size)) + 1)
            held.append(batch.slice(at, end - at))
            at, size = end, size + int(upto[end - 1] - before)
            if size >= BLOCK:
                yield block()
                made, held, size = made + 1, [], 0
                pa.default_memory_pool().release_unused()
    if held:
        yield block()


def _distinct_words(batches):
    """One row for each distinct word of each block."""
    for batch in batches:
        for block, wave, vocabulary, counts in zip(*batch.columns):
            words = _from_bytes(vocabulary, np.int64)
            columns = [np.full(len(words), block.as_py()), np.full(len(words), wave.as_py(), np.int32),
                       np.arange(len(words), dtype=np.int32), words, _from_bytes(counts, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "wave", "at", "word", "n"])


def _placed(words: pa.Table) -> pa.Table:
    """One row with the places of a block's distinct words on the line."""
    starts = np.empty(words.num_rows, np.int64)
    starts[words.column("at").to_numpy()] = words.column("start").to_numpy()
    return pa.table([words.column("block")[:1], words.column("wave")[:1], pa.array([_to_bytes(starts, np.int64)], pa.binary())],
                    ["block", "wave", "starts"])


COPIES = pa.schema([("shelf", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("uses", pa.binary()), ("vectors", pa.binary())])


def _averaged(shelf: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average of each vector of a shelf by its uses, in a row without a block.
    The keys that each block uses are kept, for the way back."""
    total, uses = np.zeros((SHELF, HIDDEN)), np.zeros(SHELF, np.int64)
    for batch in batches:
        for keys, n, vectors in zip(*(batch.column(c) for c in ("keys", "uses", "vectors"))):
            at, n = _from_bytes(keys, np.int16), _from_bytes(n, np.int64)
            total[at] += _vectors(vectors) * n[:, None]
            uses[at] += n
        asked = batch.filter(batch.column("block").is_valid())
        none = pa.nulls(asked.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays([*(asked.column(c) for c in ("shelf", "block", "keys")), none, none], schema=COPIES)
    at = np.flatnonzero(uses)
    average = (total[at] / uses[at][:, None]).astype(np.float32)
    yield pa.RecordBatch.from_pylist([{"shelf": shelf[0].as_py(), "keys": _to_bytes(at, np.int16),
                                       "uses": _to_bytes(uses[at], np.int64), "vectors": average.tobytes()}], COPIES)


def _answered(asked: pa.Table, shelf: pa.Table) -> pa.Table:
    """The vectors of a shelf that each block asked for."""
    place = np.zeros(SHELF, np.int64)
    at = _from_bytes(shelf.column("keys")[0], np.int16)
    place[at] = np.arange(len(at))
    vectors = _vectors(shelf.column("vectors")[0])
    found = [vectors.take(place[_from_bytes(keys, np.int16)], axis=0).tobytes() for keys in asked.column("keys")]
    return asked.select(["block", "shelf", "keys"]).append_column("vectors", pa.array(found, pa.binary()))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all documents and score every one.

    Returns one row per row of `docs`: the id, `n_tokens`, `log_likelihood` (sum
    over all words, natural log) and `mean_log_likelihood` (0 without words). A
    null or empty text has no words; repeated rows count as often as they occur.
    Other columns are ignored.
    """
    words = F.filter(F.split(F.lower(text_col), r"\s+"), lambda w: w != "")
    rows = docs.select(F.col(id_col), F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    id_type = rows.schema[0].dataType.simpleString()
    with shuffles_dropped(docs.sparkSession):
        blocks = saved(rows.mapInArrow(_packed, f"block long, wave int, ids array<{id_type}>, sizes binary, words binary, "
                                                "vocabulary binary, counts binary"), "word-blocks", "wave")
        scores = _block_scores(blocks)

    def rows_of(block: pa.Table, scores: pa.Table) -> pa.Table:
        sizes = _from_bytes(block.column("sizes")[0], np.int32).astype(np.int64)
        total = np.frombuffer(scores.column("scores")[0].as_buffer(), float)
        return pa.table([block.column("ids")[0].values, sizes, total, total / np.maximum(sizes, 1)],
                        [id_col, "n_tokens", "log_likelihood", "mean_log_likelihood"])

    return blocks.select("block", "ids", "sizes").groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(
        rows_of, f"`{id_col}` {id_type}, n_tokens long, log_likelihood double, mean_log_likelihood double")


def _block_scores(blocks: DataFrame) -> DataFrame:
    """One row for each block with the log-likelihoods of its documents."""
    spark = blocks.sparkSession
    held = blocks.select("block", "wave", "vocabulary", "counts").mapInArrow(
        _distinct_words, "block long, wave int, at int, word long, n long")
    vocabulary = saved(held.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    # one row for each distinct count
    before = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    groups = vocabulary.groupBy("n").agg(F.count("*").alias("words")).select(
        "n", "words", F.coalesce(F.sum(F.col("n") * F.col("words")).over(before), F.lit(0)).alias("base"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("rank"))
    groups = saved(groups, "word-counts")
    found = sorted((r["base"], r["n"], r["words"]) for r in groups.collect())
    total = found[-1][0] + found[-1][1] * found[-1][2] if found else 1
    bases, counts = (np.array([r[i] for r in found] or [i], np.int64) for i in (0, 1))
    tree = spark.sparkContext.broadcast((bases, counts, total))
    ranked = global_row_number(vocabulary, [F.desc("n"), "word"]).join(F.broadcast(groups), "n")
    placed = ranked.select("word", (F.col("base") + (F.col("_rn") - 1 - F.col("rank")) * F.col("n")).alias("start"))
    starts = held.join(placed, "word").select("block", "wave", "at", "start")
    places = saved(starts.groupBy("block").applyInArrow(_placed, "block long, wave int, starts binary"), "word-places", "wave")

    def opened(block: pa.Table, places: pa.Table):
        pa.default_memory_pool().release_unused()
        sizes, words = (_from_bytes(block.column(c)[0], np.int32) for c in ("sizes", "words"))
        starts = places.column("starts").drop_null()
        network = BlockNetwork(WordTree(*tree.value), _from_bytes(starts[0], np.int64)) if len(starts) else None
        return network, words, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), len(sizes)

    def train(block: pa.Table, places: pa.Table) -> pa.Table:
        network, flat, doc, _ = opened(block, places)
        if not network:
            return COPIES.empty_table()
        for at in range(0, len(flat), STEP):
            network.step(flat, doc, at, min(at + STEP, len(flat)), rate=0.2)
        order = np.argsort(network.keys)
        keys, uses, vectors = network.keys[order], network.uses(flat)[order], network.vectors
        del network, flat, doc
        first = np.flatnonzero(np.diff(keys >> SHELF_BITS, prepend=keys[0] - SHELF))
        # a batch for each shelf: neither side holds the whole copy a second time
        return pa.Table.from_batches([pa.record_batch([
            keys[a:a + 1] >> SHELF_BITS, block.column("block").combine_chunks(),
            *(pa.array([x], pa.binary()) for x in (_to_bytes(keys[a:b] & (SHELF - 1), np.int16), _to_bytes(uses[a:b], np.int64),
                                                   vectors.take(order[a:b], axis=0).tobytes()))], schema=COPIES)
            for a, b in zip(first, [*first[1:], len(keys)])])

    def score(block: pa.Table, needed: pa.Table) -> pa.Table:
        network, flat, doc, n_docs = opened(block, needed)
        each = np.zeros(len(flat))
        if network:
            needed = needed.filter(needed.column("shelf").is_valid())
            for shelf, keys, vectors in zip(*(needed.column(c) for c in ("shelf", "keys", "vectors"))):
                network.load((shelf.as_py() << SHELF_BITS) + _from_bytes(keys, np.int16).astype(np.int64), _vectors(vectors))
            del needed
            for at in range(0, len(flat), STEP):
                upto = min(at + STEP, len(flat))
                each[at:upto] = network.step(flat, doc, at, upto)
        return pa.table([block.column("block"), pa.array([np.bincount(doc, each, n_docs).astype(float).tobytes()], pa.binary())],
                        ["block", "scores"])

    def both(left: DataFrame, right: DataFrame, key: str = "block"):
        return left.groupBy(key).cogroup(right.groupBy(key))

    copies = "shelf long, block long, keys binary, uses binary, vectors binary"
    # a small corpus goes through at once
    waves = [F.col("wave") == i for i in range(WAVES)] if total > WAVES * BLOCK else [F.lit(True)]
    parts = [(blocks.where(wave).select("block", "sizes", "words"), places.where(wave).select("block", "starts")) for wave in waves]
    trained = [saved(both(*part).applyInArrow(train, copies).groupBy("shelf").applyInArrow(_averaged, copies), "block-vectors")
               for part in parts]
    vectors = reduce(DataFrame.union, [t.where("block is null") for t in trained])
    vectors = saved(vectors.groupBy("shelf").applyInArrow(_averaged, copies), "vectors").select("shelf", "keys", "vectors")
    scores = []
    for (texts, starts), asked in zip(parts, trained):
        asked = asked.where("block is not null").select("shelf", "block", "keys")
        answers = both(asked, vectors, "shelf").applyInArrow(_answered, "block long, shelf long, keys binary, vectors binary")
        needed = answers.unionByName(starts, allowMissingColumns=True)
        scores.append(saved(both(texts, needed).applyInArrow(score, "block long, scores binary"), "block-scores"))
    return reduce(DataFrame.union, scores)
