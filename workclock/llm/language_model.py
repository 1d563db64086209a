"""Score texts with a hierarchical Pitman-Yor language model learnt from the corpus.

Every word of a text is a customer in the restaurant of its context, the word before it; the end of a text stands before
the first word of the next.  A customer sits at a table that serves the word, or opens one; opening a table sends a
customer to the parent restaurant that all contexts share, whose own parent is the uniform distribution.  So rare words
of a context lean on what the whole corpus says about them.

Seats are sampled by Gibbs sweeps in blocks: all customers of a word leave a restaurant and are seated anew, given the
rest.  A sweep runs over the table of word pairs in parallel; the tables of each context and what the parent holds of
each word are brought up to date between sweeps.  A pair seen once has one table, so only repeated pairs are seated.
Tables are averaged over the draws of the last sweep.

Nearly all word pairs of a text are rare, so there are about as many as words in the corpus.  They are dealt out to parts,
and a row holds many pairs of one part as compressed arrays of word numbers, which takes two or three bytes a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.texts import read
from workclock.session import stored

#: Discount and strength of the context restaurants and of their parent.
DISCOUNTS = (0.7, 0.6)
STRENGTHS = (20.0, 20.0)
#: Sweeps before the last one, and draws of the last one.
SWEEPS = 3
DRAWS = 3
#: So many of the most frequent words are common: they are sent to all tasks.
COMMON_WORDS = 1 << 20
#: Common words are numbered by falling frequency.  The numbers of all others are hashes from here on.
RARE = 1 << 62
#: Tokens for each part of the word pairs, and bytes of text that a task splits at once.
PART_TOKENS = 1 << 21
PIECE_BYTES = 1 << 23

#: Word pairs of a part, ``h`` after ``c``: their counts, and their tables in units of 1 / DRAWS.  ``lone`` ones were seen once.
PAIRS = "part int, lone boolean, c binary, h binary, n binary, tables binary"
#: Words of a part: their counts, tables as a context, customers sent to the parent (both in units of 1 / DRAWS) and tables
#: there; sums of the last two and the number of words.  Rows that aren't ``own`` repeat words for the pairs of another part.
WORDS = ("part int, lone boolean, own boolean, h binary, n binary, tables binary, sent binary, above binary, "
         "all_n long, all_sent long, all_above long, words long")


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: steps from one to the next, whose high bytes are mostly alike, compressed byte by byte."""
    steps = np.diff(values.astype("<i8"), prepend=0)
    return len(steps).to_bytes(8, "little") + pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def length(value: bytes) -> int:
    """How many numbers are packed."""
    return int.from_bytes(value[:8], "little")


def unpacked(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The numbers packed in all rows of a column, one after the other."""
    out = [np.zeros(0, np.int64)]
    for value in rows.column(name).to_pylist():
        if value is not None and (n := length(value)):
            steps = np.frombuffer(pa.decompress(value[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
            out.append(np.cumsum(np.ascontiguousarray(steps.T).view("<i8").ravel()))
    return np.concatenate(out)


def dealt(parts: np.ndarray, **columns: np.ndarray) -> dict[str, list]:
    """A row for each part, with its values of each column packed."""
    order = np.argsort(parts.astype(np.min_scalar_type(int(parts.max(initial=0)))), kind="stable")
    parts = parts[order]
    begins = np.flatnonzero(np.diff(parts, prepend=-1))
    return {"part": parts[begins].tolist()} | {
        name: [packed(x) for x in np.split(values[order], begins[1:])] if len(begins) else [] for name, values in columns.items()}


def summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct keys in order, and for each the sums of its values."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    begins = np.flatnonzero(new)
    return [k[begins] for k in keys], [np.add.reduceat(v[order], begins) if len(begins) else v for v in values]


def _rows(schema: str, *tables: dict[str, list]) -> pa.Table:
    """Rows of some of the columns of a schema; the others are NULL."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    one = lambda t: pa.table([pa.array(t.get(f.name, [None] * len(t["part"])), f.type) for f in fields], schema=fields)
    return pa.concat_tables([one(t) for t in tables])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens of some texts, the number of each token among them, and where each text begins.

    Tokens are the words of a text with A-Z in lower case, and its end, which is an empty string.
    """
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.if_else(pc.equal(bare, ""), "", pc.binary_join_element_wise(bare, "", " "))
    split = pc.ascii_split_whitespace(ended)
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    begins = split.offsets.to_numpy().astype(np.int64)
    return pd.util.hash_array(words, categorize=False), coded.indices.to_numpy().astype(np.int64), begins - begins[0]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with no more text at once than a task holds easily (or one text)."""
    for batch in (b for b in batches if b.num_rows):
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1).tolist(), len(ends)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows one at a time, as each holds a whole part."""
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def seat(customers: np.ndarray, opens: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each word end up, when seated one after the other.

    ``opens`` is the weight of a new table.  Customers after the first sixteen come in groups of an eighth of those seated,
    over which the odds hardly change, so frequent words take few steps.
    """
    tables = (customers > 0).astype(float)
    seated, left = 1, np.flatnonzero(customers > 1)
    while len(left):
        group = max(1, seated // 8)
        come = np.minimum(customers[left] - seated, group).astype(np.int64)
        odds = opens[left] / (opens[left] + seated - discount * tables[left])
        tables[left] += rng.binomial(come, np.clip(odds, 0, 1))
        seated += group
        left = left[customers[left] > seated]
    return tables


@dataclass
class Layout:
    """How words are numbered and pairs dealt out: the hashes of common words in order, their numbers, and the parts."""

    common: Broadcast
    n_common: int
    parts: int

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        known, numbers = self.common.value
        rare = (hashes >> np.uint64(2)).astype(np.int64) + RARE
        if not len(known):
            return rare
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, numbers[at], rare)

    def part(self, c: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Pairs with a rare word go where that word is, all others are spread evenly."""
        return np.where(h >= RARE, h, np.where(c >= RARE, c, c + h)) % self.parts


@dataclass
class Totals:
    """Customers and tables of the parent restaurant, and the number of distinct words."""

    customers: float
    tables: float
    words: int

    def opens(self) -> float:
        """The weight of a new table in the parent."""
        return (STRENGTHS[1] + DISCOUNTS[1] * self.tables) / (self.words + 1)

    def parent(self, held):
        """The parent's probability of words that hold so much there: their customers less a discount for each table."""
        return (held + self.opens()) / (STRENGTHS[1] + self.customers)

    def weigh(self, rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        """Words with their count, their probability in the parent, and as a context the weight of all that isn't held there."""
        return {"h": unpacked(rows, "h"), "n": unpacked(rows, "n"),
                "p": self.parent(unpacked(rows, "sent") / DRAWS - DISCOUNTS[1] * unpacked(rows, "above")),
                "opens": STRENGTHS[0] + DISCOUNTS[0] * unpacked(rows, "tables") / DRAWS}


@dataclass
class Known:
    """Weights of the common words and of the rare ones of a part, by place."""

    rare: np.ndarray
    n_common: int
    n: np.ndarray
    p: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, common: dict[str, np.ndarray], rows: pa.Table, totals: Totals) -> Known:
        own = totals.weigh(rows)
        order = np.argsort(own["h"])
        order = order[own["h"][order] >= RARE]
        return cls(own["h"][order], len(common["p"]), *(np.concatenate([common[x], own[x][order]]) for x in ("n", "p", "opens")))

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """-1 for words that aren't known."""
        out, rare = numbers.copy(), np.flatnonzero(numbers >= RARE)
        at = np.searchsorted(self.rare, numbers[rare])
        found = np.append(self.rare, -1)[at] == numbers[rare]
        out[rare] = np.where(found, self.n_common + at, -1)
        return out


@dataclass
class Model:
    """What was learnt of words and of pairs, in rows of ``WORDS`` and ``PAIRS``."""

    layout: Layout
    packed_words: DataFrame
    packed_pairs: DataFrame
    totals: Totals
    n_tokens: int

    @property
    def words(self) -> DataFrame:
        """Per word (``h``) its count ``n``, its probability ``p`` in the parent, and as a context the weight ``opens`` of all
        that isn't held there."""
        return _weighed(self.packed_words, self.totals)

    @property
    def pairs(self) -> DataFrame:
        """What each word (``h``) holds in each context (``c``)."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _single(batches):
                yield pa.RecordBatch.from_pydict({"c": unpacked(batch, "c"), "h": unpacked(batch, "h"), "held": _held(batch)})

        return self.packed_pairs.mapInArrow(unpack, "c long, h long, held double")


def _held(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpacked(rows, "n") - DISCOUNTS[0] * unpacked(rows, "tables") / DRAWS


def _weighed(words: DataFrame, totals: Totals) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _single(batches):
            yield pa.RecordBatch.from_pydict(totals.weigh(batch))

    return words.where("own").mapInArrow(weigh, "h long, n long, p double, opens double")


def _common(words: DataFrame, totals: Totals) -> Broadcast:
    """Weights of the common words, by number."""
    rows = _weighed(words, totals).where(F.col("h") < RARE).toArrow()  # at most COMMON_WORDS rows
    order = np.argsort(rows["h"].to_numpy())
    return words.sparkSession.sparkContext.broadcast({x: rows[x].to_numpy()[order] for x in ("n", "p", "opens")})


def _totals(words: DataFrame) -> tuple[Totals, int]:
    sent, above, number, n = words.where("own").agg(
        *(F.coalesce(F.sum(x), F.lit(0)) for x in ("all_sent", "all_above", "words", "all_n"))).first()
    return Totals(sent / DRAWS, float(above), number), n


def _layout(texts: DataFrame, common_words: int) -> Layout:
    """Number the most frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            hashes, ids, _ = tokens(piece.column("text"))
            yield pa.RecordBatch.from_pydict({"h": hashes.view(np.int64), "n": np.bincount(ids, minlength=len(hashes))})

    counts = stored(texts.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")), "vocabulary")
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).toArrow()  # as many rows as there are different counts
    n, words = sizes["n"].to_numpy(), sizes["count"].to_numpy()
    enough = int(np.searchsorted(np.cumsum(words), common_words, "right"))
    top = counts.where(F.col("n") >= int(n[enough - 1])).toArrow() if enough else counts.limit(0).toArrow()
    hashes = top["h"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    numbers = np.empty(len(order), np.int64)
    numbers[np.lexsort((hashes, -top["n"].to_numpy()))] = np.arange(len(order))
    return Layout(texts.sparkSession.sparkContext.broadcast((hashes[order], numbers[order])), len(order),
                  1 + int(n @ words) // PART_TOKENS)


def _counted(texts: DataFrame, layout: Layout) -> DataFrame:
    """All word pairs with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            hashes, ids, _ = tokens(piece.column("text"))
            numbers = layout.numbers(hashes)
            # The last token is the end of a text, which so stands before the first one.
            pairs, n = np.unique(np.roll(ids, 1) * len(hashes) + ids, return_counts=True)
            (c, h), (n,) = summed([numbers[pairs // len(hashes)], numbers[pairs % len(hashes)]], [n])
            yield from _rows(PAIRS, dealt(layout.part(c, h), c=c, h=h, n=n)).to_batches()

    def add(rows: pa.Table) -> pa.Table:
        (c, h), (n,) = summed([unpacked(rows, "c"), unpacked(rows, "h")], [unpacked(rows, "n")])
        part = rows["part"][0].as_py()
        return _rows(PAIRS, *({"part": [part], "lone": [lone], "c": [packed(c[x])], "h": [packed(h[x])], "n": [packed(n[x])],
                               "tables": [packed(np.full(x.sum(), DRAWS))]} for lone in (True, False) if (x := (n == 1) == lone).any()))

    return stored(texts.mapInArrow(count, PAIRS).groupBy("part").applyInArrow(add, PAIRS), "pairs")


def _shares(pairs: DataFrame, layout: Layout, again: bool) -> DataFrame:
    """What pairs add to the figures of their words; ``again``: only tables beyond the first of each pair."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _single(batches):
            c, h, n, tables = (unpacked(batch, x) for x in ("c", "h", "n", "tables"))
            if again:
                more = tables > DRAWS
                c, h, n, tables = c[more], h[more], 0 * n[more], tables[more] - DRAWS
            none = np.zeros_like(n)
            (word,), (n, sent, before) = summed([np.concatenate([h, c])], [np.concatenate(x) for x in (
                (n, none), (tables, none), (none, tables))])
            yield from _rows(WORDS, dealt(word % layout.parts, h=word, n=n, sent=sent, tables=before)).to_batches()

    return pairs.mapInArrow(share, WORDS)


def _asked(pairs: DataFrame, layout: Layout) -> DataFrame:
    """Rare contexts of rare words, which are in another part than the pair; ``above`` has the pair's part."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _single(batches):
            c, h = unpacked(batch, "c"), unpacked(batch, "h")
            both = (c >= RARE) & (h >= RARE) & (c % layout.parts != h % layout.parts)
            (c, to), _ = summed([c[both], h[both] % layout.parts], [])
            yield from _rows(WORDS, dealt(c % layout.parts, h=c, above=to) | {"own": [False] * len(np.unique(c % layout.parts))}).to_batches()

    return pairs.mapInArrow(ask, WORDS)


def _added(shares: DataFrame, opens: float | None = None) -> DataFrame:
    """Words with the sums of their shares, seated in the parent anew if the weight of a new table there is given.

    Words that were asked for are repeated in the parts that asked.
    """

    def add(rows: pa.Table) -> pa.Table:
        asks = pc.equal(pc.fill_null(rows["own"], True), False)
        asked, rows = rows.filter(asks), rows.filter(pc.invert(asks))
        part = asked["part"][0].as_py() if asked.num_rows else rows["part"][0].as_py()
        (h,), values = summed([unpacked(rows, "h")], [unpacked(rows, x) for x in ("n", "tables", "sent")])
        n, tables, sent = values
        above = np.ones_like(n)
        if opens is not None:
            above = seat(np.rint(sent / DRAWS), np.full(len(n), opens), DISCOUNTS[1], np.random.default_rng(part)).astype(np.int64)
        out = [dealt(np.full(x.sum(), part), h=h[x], n=n[x], tables=tables[x], sent=sent[x], above=above[x]) | {
            "lone": [lone], "own": [True], "all_n": [n[x].sum()], "all_sent": [sent[x].sum()], "all_above": [above[x].sum()],
            "words": [x.sum()]} for lone in (True, False) if (x := (n == 1) == lone).any()]
        (c, to), _ = summed([unpacked(asked, "h"), unpacked(asked, "above")], [])
        at = np.searchsorted(h, c)
        for lone in (True, False):
            # Words of the other kind are seated elsewhere.
            x = np.flatnonzero((np.append(h, -1)[at] == c) & ((np.append(n, 0)[at] == 1) == lone))
            y = at[x]
            sent_on = dealt(to[x], h=h[y], n=n[y], tables=tables[y], sent=sent[y], above=above[y])
            out.append(sent_on | {"lone": [lone] * len(sent_on["part"]), "own": [False] * len(sent_on["part"])})
        return _rows(WORDS, *out)

    return stored(shares.groupBy("part").applyInArrow(add, WORDS), "words")


def _seated(repeated: DataFrame, words: DataFrame, totals: Totals, draws: int) -> DataFrame:
    """Repeated pairs with their ``tables``, averaged over some draws."""
    common = _common(words, totals)

    def sit(pairs: pa.Table, own: pa.Table) -> pa.Table:
        if not pairs.num_rows:
            return _rows(PAIRS, {"part": []})
        known = Known.of(common.value, own, totals)
        c, h, n = (unpacked(pairs, x) for x in ("c", "h", "n"))
        odds = known.opens[known.places(c)] * known.p[known.places(h)]
        part = pairs["part"][0].as_py()
        rng = np.random.default_rng([part, int(totals.tables)])
        tables = sum(seat(n, odds, DISCOUNTS[0], rng) for _ in range(draws)) * (DRAWS // draws)
        return _rows(PAIRS, {"part": [part], "lone": [False], "c": [packed(c)], "h": [packed(h)], "n": [packed(n)],
                             "tables": [packed(tables)]})

    return repeated.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(sit, PAIRS)


def fit(texts: DataFrame, text: str = "text", common_words: int = COMMON_WORDS) -> Model:
    """Learn from all given texts; NULL and empty ones consist of their end alone."""
    texts = texts.select(F.col(text).alias("text"))
    layout = _layout(texts, common_words)
    pairs = _counted(texts, layout)
    # At first, each word has one table in each of its contexts and one in the parent.
    asked = stored(_asked(pairs, layout), "asked")
    first = words = _added(_shares(pairs, layout, False).unionByName(asked))
    totals, n_tokens = _totals(words)
    # Words seen once are in no repeated pair, so nothing about them changes.
    lone, repeated = first.where("lone"), pairs.where("not lone")
    for draws in [1] * SWEEPS + [DRAWS]:
        # Stored, so that no task runs two Python steps at once, each with its own memory.
        seats = stored(_seated(repeated, words.where("not lone"), totals, draws), "seats")
        words = _added(first.where("own and not lone").unionByName(_shares(seats, layout, True)).unionByName(asked), totals.opens())
        words = words.unionByName(lone)
        totals, _ = _totals(words)
    return Model(layout, words, pairs.where("lone").unionByName(seats), totals, n_tokens)


def score(docs: DataFrame, model: Model, text: str = "text", doc_id: str = "doc_id",
          common_words: int = COMMON_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, both sums of log10 probabilities.

    A word's probability is what its context leaves to the parent, times the parent's probability, times a gain if the
    pair was seen.  The first two depend on single words: the most frequent are looked up where texts are read, all others
    along with the gains, in the part of the pair.  NULL and empty texts are scored by their end alone.  Repeated rows are
    scored alike.
    """
    layout, totals = model.layout, model.totals
    common = _common(model.packed_words, totals)
    limit = min(common_words, layout.n_common)
    floor = float(np.log10(model.n_tokens + totals.words + 1))
    unseen = float(np.log10(totals.parent(0.0)))
    log = lambda n, p, opens: np.log10(p * opens / (STRENGTHS[0] + n))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            hashes, ids, begins = tokens(piece.column("text"))
            numbers, rows = layout.numbers(hashes), piece.num_rows
            here = np.flatnonzero(numbers < limit)
            n, p, opens = (common.value[x][numbers[here]] for x in ("n", "p", "opens"))
            found, base, logs = np.zeros(len(hashes), np.int64), np.zeros(len(hashes)), np.full(len(hashes), unseen)
            found[here], base[here], logs[here] = 1, np.log10(n + 1), log(n, p, opens)
            add = lambda values: np.add.reduceat(values[ids], begins[:-1])
            first = piece.column("row")[0].as_py()
            # Sorted by pair, so that steps are small.
            by_number = np.argsort(numbers)
            rank = np.empty_like(by_number)
            rank[by_number] = np.arange(len(rank))
            order = np.argsort(rank[np.roll(ids, 1)] * len(rank) + rank[ids], kind="stable")
            c, h = numbers[np.roll(ids, 1)[order]], numbers[ids[order]]
            parts = dealt(layout.part(c, h), c=c, h=h, doc=np.repeat(np.arange(rows), np.diff(begins))[order])
            others = len(parts["part"])
            whole = pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), piece.column("doc_id"))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([first % layout.parts, *parts["part"]], pa.int32()), "row": [first] * (1 + others),
                **{x: pa.array([None, *parts[x]], pa.binary()) for x in ("c", "h")}, "n": pa.nulls(1 + others, pa.binary()),
                "tables": pa.nulls(1 + others, pa.binary()), "doc": pa.array([packed(np.arange(rows)), *parts["doc"]], pa.binary()),
                "doc_ids": pa.concat_arrays([whole, pa.nulls(others, whole.type)]),
                "n_tokens": pa.array([packed(np.diff(begins)), *[None] * others], pa.binary()),
                "known": pa.array([packed(add(found)), *[None] * others], pa.binary()),
                **{name: pa.array([add(x), *[None] * others], pa.list_(pa.float64())) for name, x in (("base", base), ("score", logs))}})

    def gain(rows: pa.Table, own: pa.Table) -> pa.Table:
        known = Known.of(common.value, own, totals)
        key = lambda c, h: np.where((c < 0) | (h < 0), -1, c << 31 | h)
        learnt = rows.filter(pc.is_null(rows["row"]))
        c, h = (known.places(unpacked(learnt, x)) for x in ("c", "h"))
        pairs, gains = key(c, h), np.log10(1 + _held(learnt) / (known.opens[c] * known.p[h]))
        order = np.argsort(pairs)
        pairs, gains = np.append(pairs[order], -2), np.append(gains[order], 0.0)
        out = [rows.filter(pc.is_valid(rows["doc_ids"]))]
        wanting = rows.filter(pc.and_(pc.is_valid(rows["row"]), pc.is_null(rows["doc_ids"])))
        some = 1 + wanting.num_rows // 8  # an eighth at a time takes less memory
        for looked in (wanting.slice(i, some) for i in range(0, wanting.num_rows, some)):
            numbers, doc = unpacked(looked, "h"), unpacked(looked, "doc")
            h = known.places(numbers)
            wanted = key(known.places(unpacked(looked, "c")), h)
            at = np.searchsorted(pairs[:-1], wanted)
            logs = np.where(pairs[at] == wanted, gains[at], 0.0)
            late = (numbers >= limit) & (h >= 0)
            n, p, opens = (x[h[late]] for x in (known.n, known.p, known.opens))
            logs[late] += log(n, p, opens) - unseen
            base = np.zeros(len(h))
            base[late] = np.log10(n + 1)
            # Sums for each document of each row.
            width = 1 + int(doc.max())
            of = np.repeat(np.arange(looked.num_rows), [length(x) for x in looked["h"].to_pylist()])
            (place,), (found, base, logs) = summed([of * width + doc], [late.astype(np.int64), base, logs])
            sums = dealt(place // width, doc=place % width, known=found)
            ends = np.flatnonzero(np.diff(place // width)) + 1
            short = lambda x: np.split(x.astype(np.float32).astype(float), ends)  # half of the bytes are zero
            new = {"part": looked["part"], "row": looked["row"], "doc": sums["doc"], "known": sums["known"], "base": short(base),
                   "score": short(logs)}
            out.append(pa.table([new[f.name] if f.name in ("part", "row") else pa.array(new[f.name], f.type) if f.name in new
                                 else pa.nulls(looked.num_rows, f.type) for f in rows.schema], schema=rows.schema))
        return pa.concat_tables(out)

    def add_up(rows: pa.Table) -> pa.Table:
        whole = pc.is_valid(rows["doc_ids"])
        first, others = rows.filter(whole), rows.filter(pc.invert(whole))
        floats = lambda of, name: of[name].combine_chunks().flatten().to_numpy()
        n_tokens, known, base, logs = unpacked(first, "n_tokens"), unpacked(first, "known"), floats(first, "base"), floats(first, "score")
        doc = unpacked(others, "doc")
        plus = lambda a, b: a + np.bincount(doc, b, minlength=len(a))
        return pa.table({"doc_id": first["doc_ids"].combine_chunks().flatten(), "n_tokens": n_tokens,
                         "n_known": plus(known, unpacked(others, "known")).astype(np.int64),
                         "base_score": plus(base, floats(others, "base")) - n_tokens * floor, "score": plus(logs, floats(others, "score"))})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, row long, c binary, h binary, n binary, tables binary, doc binary, doc_ids array<{kind}>, n_tokens binary, "
              "known binary, base array<double>, score array<double>")
    looked = rows.mapInArrow(look_up, schema).unionByName(
        model.packed_pairs.select("part", "c", "h", "n", "tables"), allowMissingColumns=True)
    return (looked.groupBy("part").cogroup(model.packed_words.groupBy("part")).applyInArrow(gain, schema)
            .groupBy("row").applyInArrow(add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the log10 probability of its text, by the model and by plain word counts.

    A seventh of the documents, by a checksum of the id, is held out from training.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
