"""Scoring texts with a hierarchical Pitman-Yor model of words.

Every word is a restaurant whose customers are the words that followed it, and
the tables at which a word is served there are customers of the one parent
restaurant that all of them share. Gibbs sampling goes back and forth between
the customers of both levels and their discounts and strengths; averaged over
the samples, the seating gives each word's probability.

Texts stay in chunks. A chunk asks for its distinct word pairs and words only,
packed by the shard that keeps them, and a shard answers in the same order:

1. Shards of word pairs count the pairs of all chunks and sample both levels,
   with the parent as their own tables show it.
2. Shards of words add up the tables of all shards and sample the parent.
3. Every chunk scores its texts with the answers.

A frequent word's restaurant is spread over several shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import lower_ascii, staged, words

#: Discount and strength from which sampling starts, of the parent restaurant and of the others.
PARENT, CHILD = (0.6, 10.0), (0.8, 5.0)
#: Moves of every word's customers before samples count, and those that count.
BURN_IN, SAMPLES = 10, 10
CHUNK_TOKENS = SHARD_TOKENS = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ROWS = "chunk long, kind int, part int, ids array<long>, a binary, b binary, c binary, total long"


def pack(x: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes of its entries before all second ones."""
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def draw_rule(
    rule: tuple[float, float], guests: np.ndarray, opened: np.ndarray, size: np.ndarray, random: np.random.Generator
) -> tuple[float, float]:
    """Discount and strength drawn given a seating, by Teh's auxiliary variables.

    ``guests`` and ``opened`` are the customers and tables of each restaurant,
    ``size`` the customers at each table; tables for one may be left out. The
    priors are Beta(1, 1) and Gamma(1, 1).
    """
    discount, strength = rule

    def larger(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """1, 2, 3... and how many of ``x`` exceed each."""
        n = len(x) - np.cumsum(np.bincount(x))[1:-1]
        return np.arange(1, len(n) + 1), n

    at, n = larger(opened)
    strong = random.binomial(n, strength / (strength + discount * at))
    new = (n - strong).sum()
    at, n = larger(size)
    old = (n - random.binomial(n, (at - 1) / (at - discount))).sum()
    spread = np.log(random.beta(strength + 1, guests[guests > 1] - 1)).sum()
    return float(np.clip(random.beta(1 + new, 1 + old), 1e-3, 0.999)), float(max(random.gamma(1 + strong.sum()) / (1 - spread), 1e-3))


def seat(
    customers: np.ndarray,
    restaurant: np.ndarray,
    rule: tuple[float, float],
    parent: Callable[[np.ndarray], np.ndarray],
    random: np.random.Generator,
    moves: tuple[int, int] = (BURN_IN, SAMPLES),
    sampled: Callable[[tuple[float, float], np.ndarray, np.ndarray], tuple[float, float]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Tables at which each dish's ``customers`` sit, in the last sample and on average.

    A dish is a word in one ``restaurant``; ``parent`` gives the dishes'
    probabilities in the parent restaurant from their tables. Each move lets
    one random customer of every dish leave and sit down again, and takes all
    other dishes as they were before it. After each move ``sampled`` may sample
    all else from the rule, the tables of each dish and the customers at each
    table (without dishes of one customer), and return the next rule.
    """
    discount, strength = rule
    tables = np.ones(len(customers), np.int64)

    def new_table() -> np.ndarray:
        return (strength + discount * np.bincount(restaurant, tables)[restaurant]) * parent(tables)

    # start from the expected number of tables, some much fuller than others
    weight = new_table()
    tables = np.clip(1 + weight * np.log((weight + customers) / (weight + 1)), 1, customers).astype(np.int64)
    many = np.flatnonzero(customers > 1)
    people, taken = customers[many], tables[many]
    of, first = np.repeat(np.arange(len(many)), taken), np.cumsum(taken) - taken
    pull = random.standard_gamma(1 - discount, len(of)) + 1e-9
    size = 1 + ((people - taken)[of] * pull / np.bincount(of, pull, len(many))[of]).astype(np.int64)
    size[first] += people - np.bincount(of, size, len(many)).astype(np.int64)
    del weight, first, pull
    mean, (burn_in, samples) = np.zeros(len(customers)), moves
    for move in range(burn_in + samples):
        leaves = np.searchsorted(np.cumsum(size), np.cumsum(people) - people + random.integers(0, people), "right")
        size[leaves] -= 1
        taken = np.bincount(of[size > 0], minlength=len(many))
        tables[many] = taken
        fresh, known = new_table()[many], people - 1 - discount * taken
        alone = random.random(len(many)) * (fresh + known) < fresh
        pull = np.where(size > 0, size - discount, 0)
        reach, last = np.cumsum(pull), np.cumsum(np.bincount(of, minlength=len(many))) - 1
        joins = np.searchsorted(reach, reach[last] - random.random(len(many)) * known, "left")
        size[np.minimum(joins, last)[~alone]] += 1
        new = np.flatnonzero(alone)
        of, size = np.insert(of, last[new] + 1, new), np.insert(size, last[new] + 1, 1)
        of, size = of[size > 0], size[size > 0]
        tables[many] = np.bincount(of, minlength=len(many))
        if sampled:
            discount, strength = sampled((discount, strength), tables, size)
        if move >= burn_in:
            mean += tables / samples
    return tables, mean


class Restaurants:
    """Restaurants of one level whose discount and strength are sampled along with the seating.

    ``dish`` numbers the words served, from 0. With ``above``, all restaurants
    share one parent, whose customers are their tables: both levels and both
    rules are sampled back and forth. Without, all words are equally likely there.
    """

    def __init__(self, restaurant: np.ndarray, dish: np.ndarray, rule: tuple[float, float], random: np.random.Generator, above: bool = False):
        self.restaurant, self.dish, self.rule, self.random = restaurant, dish, rule, random
        self.words = int(dish.max()) + 1
        every = np.arange(self.words)
        self.above = Restaurants(np.zeros(self.words, np.int64), every, PARENT, random) if above else None
        self.opened = np.ones(self.words)

    def parent(self, tables: np.ndarray) -> np.ndarray:
        if not self.above:
            return np.full(len(tables), 1 / self.words)
        (discount, strength), served = self.above.rule, np.bincount(self.dish, tables, self.words)
        kept = np.maximum(served - discount * self.opened, 0)
        return ((kept + (strength + served.sum() - kept.sum()) / self.words) / (strength + served.sum()))[self.dish]

    def seat(self, customers: np.ndarray, moves: tuple[int, int] = (BURN_IN, SAMPLES)) -> tuple[np.ndarray, np.ndarray]:
        """As the function ``seat``; ``rule`` becomes the mean of its samples."""
        guests, rules = np.bincount(self.restaurant, customers).astype(np.int64), []

        def sampled(rule: tuple[float, float], tables: np.ndarray, size: np.ndarray) -> tuple[float, float]:
            if self.above:
                self.opened, _ = self.above.seat(np.bincount(self.dish, tables, self.words).astype(np.int64), (0, 1))
            rules.append(draw_rule(rule, guests, np.bincount(self.restaurant, tables).astype(np.int64), size, self.random))
            return rules[-1]

        found = seat(customers, self.restaurant, self.rule, self.parent, self.random, moves, sampled)
        self.rule = tuple(np.mean(rules[moves[0] :], axis=0).tolist())
        return found


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    names = ["chunk", "kind", "part", "ids", "a", "b", "c", "total"]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in order: ids, distinct words, the place of each token among them, and each text's size (negative: not learned from)."""
    first = TaskContext.get().partitionId() << 32
    ids, parts, sizes, held = [], [], [], 0

    def row():
        found, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        return _batch([(first, 0, 0, ids, pack(found), pack(tokens.astype(np.int32)), pack(np.array(sizes)), len(tokens))])

    for batch in batches:
        hashes = batch.column("hashes")
        values, ends = hashes.values.to_numpy().view(np.uint64), hashes.offsets.to_numpy()
        for key, learn, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("learn").to_pylist(), ends[:-1], ends[1:]):
            ids.append(key)
            parts.append(values[a:b])
            sizes.append(int(b - a) * (1 if learn else -1))
            held += b - a
            if held >= CHUNK_TOKENS:
                yield row()
                first, ids, parts, sizes, held = first + 1, [], [], [], 0
    if ids:
        yield row()


class _Chunk:
    """The distinct words of one chunk and, once ``paired``, its distinct pairs, with the shard that keeps each."""

    def __init__(self, a: bytes, b: bytes, c: bytes, shards: int, wide: dict[int, int]):
        self.words, self.tokens, sizes = unpack(a, np.uint64), unpack(b, np.int32), unpack(c, np.int64)
        self.sizes = np.abs(sizes)
        self.learned = np.repeat(sizes > 0, self.sizes)
        self.shards, self.wide = shards, wide
        self.word_shard = (self.words * _SPREAD >> np.uint64(33)).astype(np.int64) % shards

    def paired(self) -> _Chunk:
        # each text ends with the end mark, which is also what comes before the next
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]]).astype(np.int64)
        before <<= 32
        before |= self.tokens
        pairs, of = np.unique(before, return_inverse=True)
        self.pair_of, self.first, self.second = (x.astype(np.int32) for x in (of, pairs >> 32, pairs & 0xFFFFFFFF))
        width = np.array([self.wide.get(w, 1) for w in self.words.tolist()]) if self.wide else np.ones(len(self.words), np.int64)
        self.pair_shard = (self.word_shard[self.first] + (self.words[self.second] >> np.uint64(20)).astype(np.int64) % width[self.first]) % self.shards
        return self


def _slices(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its entries, in rising order."""
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def _joined(rows: list[dict], column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(r[column], kind) for r in rows)])


def _distinct_pairs(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Where each pair of ``rows`` stands among the distinct ones, and the count and words of those."""
    pairs = [unpack(r["a"], np.uint64)[unpack(r["b"], np.int32)].reshape(2, -1) for r in rows]
    (first, second), count = np.concatenate(pairs, 1), _joined(rows, "c", np.int32)
    _, one, where = np.unique((first ^ first >> np.uint64(29)) * _SPREAD + second, return_index=True, return_inverse=True)
    return where.astype(np.int32), np.bincount(where, count).astype(np.int64), first[one], second[one]


def _answers(rows: list[dict], **columns: np.ndarray) -> list[tuple]:
    """``columns``, cut into what each of the asking ``rows`` gets."""
    cuts = np.cumsum([r["total"] for r in rows])[:-1]
    split = [np.split(x, cuts) for x in columns.values()]
    empty = [None] * (3 - len(columns))
    return [(r["chunk"], r["kind"], r["part"], None, *map(pack, x), *empty, None) for r, *x in zip(rows, *split)]


def _frequent(chunks: DataFrame, shards: int) -> dict[int, int]:
    """Words that begin more pairs than a shard should hold, with the shards they need.

    No more than two words for every shard can be that frequent.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            counts = np.bincount(unpack(row["b"], np.int32))
            often = np.flatnonzero(counts * 2 * shards > counts.sum())
            words = unpack(row["a"], np.uint64)[often].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts[often])], ["word", "n"])

    found = chunks.select("a", "b").mapInArrow(common, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = found.filter(F.col("n") * 2 > SHARD_TOKENS).collect()
    return {r["word"] % 2**64: min(shards, -(-2 * r["n"] // SHARD_TOKENS)) for r in found}


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, under a model of the texts where ``learn`` holds.

    Returns one row per row of ``docs``: ``doc_id``, ``learned``, ``n_tokens``
    (words and one end mark), ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (single words, half a count added to each)
    and ``score``. ``learn`` may use all columns; NULL counts as false. A NULL
    or empty text is its end mark alone, repeated and NULL ids are scored one
    by one, and no rows give no rows. Words never seen share one place.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    end = F.array(F.xxhash64(F.lit("")))
    hashes = F.concat(F.transform(words(lower_ascii(text)), lambda w: F.xxhash64(w)), end)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), hashes.alias("hashes"))
    chunks = staged(rows.mapInArrow(_chunks, _ROWS), "text-chunks")
    shards = max(1, -(-(chunks.agg(F.sum("total")).first()[0] or 0) // SHARD_TOKENS))
    wide = _frequent(chunks, shards)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            x = _Chunk(row["a"], row["b"], row["c"], shards, wide).paired()
            count = np.bincount(x.pair_of, x.learned).astype(np.int32)
            for part, at in _slices(x.pair_shard):
                used, places = np.unique(np.concatenate([x.first[at], x.second[at]]), return_inverse=True)
                yield _batch([(row["chunk"], 1, part, None, pack(x.words[used]), pack(places.astype(np.int32)), pack(count[at]), len(at))])

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            x = _Chunk(row["a"], row["b"], row["c"], shards, wide)
            count = np.bincount(x.tokens, x.learned).astype(np.int32)
            yield _batch([(row["chunk"], 2, part, None, pack(x.words[at]), pack(count[at]), None, len(at)) for part, at in _slices(x.word_shard)])

    def seat_pairs(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["chunk"])
        where, customers, first, second = _distinct_pairs(rows)
        rows = [r | {"a": None, "b": None, "c": None} for r in rows]
        seen = np.flatnonzero(customers)
        places, restaurant = np.unique(first[seen], return_inverse=True)
        dishes, dish = np.unique(second[seen], return_inverse=True)
        del first, second
        kept, out = np.zeros(len(customers), np.float32), []
        if len(seen):
            level = Restaurants(restaurant, dish, CHILD, np.random.default_rng(rows[0]["part"]), above=True)
            tables, mean = level.seat(customers[seen])
            discount, strength = level.rule
            kept[seen] = customers[seen] - discount * mean
            # whole numbers take a fraction of the bytes of their products with the discount
            opened = np.rint(np.bincount(restaurant, mean) * SAMPLES)
            for words_, sums, unit, kind in ((places, opened, discount / SAMPLES, 3), (dishes, np.bincount(dish, tables), 1.0, 4)):
                shard = (words_ * _SPREAD >> np.uint64(33)).astype(np.int64) % shards
                sums, unit = sums.astype(np.int64), np.array([unit]).tobytes()
                out += [(None, kind, part, None, pack(words_[at]), pack(sums[at]), unit, len(at)) for part, at in _slices(shard)]
            out.append((None, 0, 0, None, np.array([customers.sum(), strength * customers.sum()]).tobytes(), None, None, None))
        return pa.Table.from_batches([_batch(_answers(rows, a=kept[where]) + out)])

    def seat_words(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["kind"], r["chunk"] or 0, r["a"]))
        asked = [r for r in rows if r["kind"] == 2]
        found, where = np.unique(_joined(asked, "a", np.uint64), return_inverse=True)
        count = np.bincount(where, _joined(asked, "b", np.int32), minlength=len(found)).astype(np.int64)
        freed, served = np.zeros((2, len(found)))
        for r in rows:
            if r["kind"] > 2:
                at = np.searchsorted(found, unpack(r["a"], np.uint64))
                (freed if r["kind"] == 3 else served)[at] += unpack(r["b"], np.int64) * np.frombuffer(r["c"])
        seen, kept, strength = np.flatnonzero(served), np.zeros(len(found)), 0.0
        if len(seen):
            customers = served[seen].astype(np.int64)
            level = Restaurants(np.zeros(len(seen), np.int64), np.arange(len(seen)), PARENT, np.random.default_rng(rows[0]["part"]))
            _, mean = level.seat(customers)
            discount, strength = level.rule
            kept[seen] = customers - discount * mean
        totals = np.array([count.sum(), np.count_nonzero(count), served.sum(), kept.sum(), strength * served.sum()])
        out = _answers(asked, a=count[where], b=freed.astype(np.float32)[where], c=kept.astype(np.float32)[where])
        return pa.Table.from_batches([_batch([*out, (None, 5, 0, None, totals.tobytes(), None, None, None)])])

    pairs = staged(chunks.mapInArrow(ask_pairs, _ROWS).groupBy("part").applyInArrow(seat_pairs, _ROWS), "seated-pairs")
    single = chunks.mapInArrow(ask_words, _ROWS).union(pairs.filter("kind > 2")).groupBy("part").applyInArrow(seat_words, _ROWS)
    single = staged(single, "seated-words")

    def totals(rows: DataFrame, n: int) -> np.ndarray:
        return np.sum([np.zeros(n), *(np.frombuffer(r["a"]) for r in rows.select("a").collect())], axis=0)

    n, v, served, kept_above, s1 = totals(single.filter("kind = 5"), 5)
    seated, s2 = totals(pairs.filter("kind = 0"), 2)
    # shards sample their own rules; a common strength keeps probabilities whole
    s1, s2 = s1 / served if served else PARENT[1], s2 / seated if seated else CHILD[1]

    def score(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["kind"], r["part"]))
        x = _Chunk(rows[0]["a"], rows[0]["b"], rows[0]["c"], shards, wide).paired()
        of_pairs, of_words = [r for r in rows if r["kind"] == 1], [r for r in rows if r["kind"] == 2]
        pair_order, word_order = np.argsort(x.pair_shard, kind="stable"), np.argsort(x.word_shard, kind="stable")
        kept = np.empty(len(x.first))
        kept[pair_order] = _joined(of_pairs, "a", np.float32)
        count, freed, parent = np.empty((3, len(x.words)))
        count[word_order], freed[word_order], parent[word_order] = (_joined(of_words, c, k) for c, k in (("a", np.int64), ("b", np.float32), ("c", np.float32)))
        parent = (parent + (s1 + served - kept_above) / (v + 1)) / (s1 + served)
        chance = (kept + (s2 + freed[x.first]) * parent[x.second]) / (s2 + count[x.first])
        starts = np.cumsum(x.sizes) - x.sizes
        per_text = lambda values: np.add.reduceat(values, starts)
        base = np.log10((count + 0.5) / (n + 0.5 * (v + 1)))
        return pa.table({
            "doc_id": pa.array(rows[0]["ids"], pa.int64()),
            "learned": x.learned[starts],
            "n_tokens": x.sizes,
            "n_known": per_text((count > 0).astype(np.int64)[x.tokens]),
            "train_tokens": np.full(len(starts), int(n)),
            "base_score": per_text(base[x.tokens]),
            "score": per_text(np.log10(chance)[x.pair_of]),
        })

    everything = chunks.union(pairs.filter("kind = 1")).union(single.filter("kind = 2"))
    return everything.groupBy("chunk").applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
