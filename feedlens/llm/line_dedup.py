"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by how often they
occur, the rarest first.  Two sets with a Jaccard similarity of at least ``PERCENT`` % share
one of their first few words (prefix filter), differ little in size (length
filter) and have few other words before it (positional filter); 128-bit
signatures rule out most of what remains before the words themselves are compared.

Each line is first compared with the likeliest earlier one.  Lines that this doesn't decide
meet all others that share a word with them in cells of bounded size, where a line is done with
its first match.  Pairs are never listed, so memory grows with the lines and not with their square.

Word frequencies come from one table of ``BUCKETS`` counters over all documents.  Words
that share a counter only blur the order, which costs time but loses no match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.tables import parts, row_keys, stored, stored_by

PERCENT = 80
BUCKETS, SEGMENTS = 1 << 20, 64
#: Rows of one word that are all compared by signature in one task.  In larger groups each row only meets its
#: next STEPS ones, to find a likely line, and the cells do the rest.
GROUP, STEPS = 20_000, 100
#: Lines of each side that meet in one cell, about, and pairs and words that are compared at a time there.
CELL, PAIRS, WORDS = 4_000, 1 << 18, 1 << 22
#: What the join finds: lines that repeat a set, lines whose words are needed to decide, the likeliest earlier
#: line of these, and who shares a word where that may not be enough (``asks``: for this line).
REPEAT, ASK, PAIR, MEMBER = 0, 1, 2, 3
FOUND = "kind INT, doc_id LONG, line INT, near_id LONG, near_line INT, word LONG, asks BOOLEAN"
#: Bits of a set's hash that go with each of its first words, besides the signature.
SET_BITS = np.uint64((1 << 40) - 1)
LINE = np.dtype([("doc_id", np.int64), ("line", np.int32)])
_PACKED = {"doc": np.int64, "line": np.int32, "set": np.uint64, "word": np.uint32, "size": np.int32, "place": np.int32, "low": np.uint64, "high": np.uint64}
_SMALL = {"doc", "line", "set", "size", "place"}


class Lines:
    """The distinct words of every line of a slice, for lines that have any.

    Line i has document ``doc[i]`` (a row of the slice), number ``line[i]`` within it and the
    words between ``bounds[i]`` and ``bounds[i + 1]``, in the order of ``rarity``.
    """

    def __init__(self, column: pa.Array, rarity: np.ndarray | None = None):
        data, offsets = arrays.text_bytes(column)
        words, starts, _ = arrays.words(data, offsets)
        owner = arrays.owners(starts, offsets)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        line = breaks[starts] + owner  # grows with every line and document
        rank = rarity[words & np.uint64(BUCKETS - 1)] if rarity is not None else np.zeros(len(words), np.uint32)
        # one sort key: line, then rank by its logarithm, then 36 bits of the word
        level = np.minimum(np.log2(rank + 1.0) * 4, 127).astype(np.uint64)
        within = level << np.uint64(36) | words >> np.uint64(28)
        if breaks[-1] + len(column) < 1 << 21:
            order = np.argsort(line.astype(np.uint64) << np.uint64(43) | within)
        else:  # more lines than the key has room for
            order = np.lexsort((within, line))
        words, line, owner, starts = words[order], line[order], owner[order], starts[order]
        new = np.concatenate([[True], (words[1:] != words[:-1]) | (line[1:] != line[:-1])]) if len(words) else np.zeros(0, bool)
        words, line, owner, starts = words[new], line[new], owner[new], starts[new]
        first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(words) else np.zeros(0, np.int64)
        self.words, self.bounds = words, np.concatenate([first, [len(words)]])
        self.size = np.diff(self.bounds)
        self.doc = owner[first]
        self.line = (breaks[starts[first]] - breaks[offsets[owner[first]]]).astype(np.int32)

    def combine(self, values: np.ndarray, how: np.ufunc) -> np.ndarray:
        return how.reduceat(values, self.bounds[:-1]) if len(self.size) else values[:0]

    def sets(self) -> np.ndarray:
        """A 64-bit hash of each line's set."""
        return arrays.mix(self.combine(arrays.mix(self.words), np.add) + self.size.astype(np.uint64))


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """Counters of the occurrences of words over all documents; their number is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in arrays.slices(batches, "text"):
            words, _, _ = arrays.words(*arrays.text_bytes(batch.column("text")))
            counts += np.bincount((words & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        bounds = np.arange(SEGMENTS + 1) * (BUCKETS // SEGMENTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SEGMENTS, dtype=np.int32)), arrays.binary_column(counts, bounds)], ["part", "counts"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = arrays.unpack(table.column("counts"), np.int64).reshape(-1, BUCKETS // SEGMENTS).sum(axis=0)
        return pa.table([table.column("part").slice(0, 1), arrays.binary_column(total, np.array([0, len(total)]))], ["part", "counts"])

    schema = "part INT, counts BINARY"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)]) if rows else np.zeros(BUCKETS, np.int64)
    return np.minimum(counts, (1 << 32) - 1).astype(np.uint32)


def signatures(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two halves of a 128-bit signature for each set of ``words``, which start at ``first``.

    A bit tells whether an odd number of words falls on it.  So two signatures differ in no more bits than
    the sets in words, and those of long sets tell as much as those of short ones.
    """
    bit = np.uint64(1) << (words >> np.uint64(33) & np.uint64(63))
    upper = (words >> np.uint64(45) & np.uint64(1)).astype(bool)
    return [np.bitwise_xor.reduceat(np.where(upper == side, bit, np.uint64(0)), first) if len(first) else bit[:0] for side in (False, True)]


def _deal_lines(n_parts: int, rarity):
    """Lines dealt out by their set, and the first words of each new set by word."""

    def rows(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        packed = arrays.pack_by(part.astype(np.int32), columns, _SMALL)
        nothing = pa.nulls(len(packed), pa.binary())
        names = packed.schema.names
        return pa.RecordBatch.from_arrays(
            [packed.column("part"), *(packed.column(c) if c in names else nothing for c in _PACKED)], ["part", *_PACKED]
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            lines = Lines(batch.column("text"), rarity.value)
            doc, sets = batch.column("doc_id").to_numpy()[lines.doc], lines.sets()
            order = np.lexsort((lines.line, doc, sets))
            new = np.zeros(len(sets), bool)
            new[order[np.flatnonzero(np.concatenate([[True], sets[order][1:] != sets[order][:-1]]))] if len(sets) else order] = True
            yield rows(arrays.mix(doc[~new].view(np.uint64)) % np.uint64(n_parts), doc=doc[~new], line=lines.line[~new])
            yield rows(sets[new] % np.uint64(n_parts), doc=doc[new], line=lines.line[new], set=sets[new])

            signs = signatures(lines.words, lines.bounds[:-1])
            least = -(-PERCENT * lines.size // 100)
            # a very short set resembles only its equals, which are found by the set itself
            length = np.where(new & (100 * lines.size >= PERCENT * (lines.size + 1)), lines.size - least + 1, 0)
            row = np.repeat(np.arange(len(sets)), length)
            place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            # half of a word's bits: words that share them only make more candidates
            word = (lines.words[lines.bounds[:-1][row] + place] >> np.uint64(20)).astype(np.uint32)
            yield rows(
                word % np.uint32(n_parts), doc=doc[row], line=lines.line[row], word=word, set=sets[row] & SET_BITS, size=lines.size[row].astype(np.int32),
                place=place.astype(np.int32), low=signs[0][row], high=signs[1][row],
            )

    return deal


def similar_sets(word: np.ndarray, size: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray, large: np.ndarray) -> Iterator[tuple]:
    """Rows, sorted by word and size, that share a word and pass all filters: both places and how far signatures differ.

    Rows in ``large`` groups meet only the next ``STEPS`` ones.
    """
    left, step = np.arange(len(word)), 1
    while True:
        left = left[left + step < len(word)]
        if step == STEPS + 1:
            left = left[~large[left]]
        right = left + step
        near = (word[left] == word[right]) & (100 * size[left].astype(np.int64) >= PERCENT * size[right].astype(np.int64))
        left, right = left[near], right[near]  # sizes only grow, so the others have no further partner
        if not len(left):
            return
        total = size[left].astype(np.int64) + size[right]
        apart = total - 2 * -(-PERCENT * total // (100 + PERCENT))  # most words that only one of the two may have
        differ = np.bitwise_count(low[left] ^ low[right]).astype(np.int64) + np.bitwise_count(high[left] ^ high[right])
        kept = (place[left] + place[right] <= apart) & (differ <= apart)
        yield left[kept], right[kept], differ[kept]
        step += 1


def _read(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [arrays.unpack(table.column(c), _PACKED[c], c in _SMALL) for c in names]


def _found(kind: int, lines: np.ndarray, near: np.ndarray | None = None, word: np.ndarray | None = None, asks: np.ndarray | None = None) -> pa.Table:
    none = pa.nulls(len(lines))
    near = [none.cast(pa.int64()), none.cast(pa.int32())] if near is None else [pa.array(near["doc_id"]), pa.array(near["line"])]
    group = [none.cast(pa.int64()), none.cast(pa.bool_())] if word is None else [pa.array(word.astype(np.int64)), pa.array(asks)]
    columns = [pa.array(np.full(len(lines), kind, np.int32)), pa.array(lines["doc_id"]), pa.array(lines["line"]), *near, *group]
    return pa.table(columns, ["kind", "doc_id", "line", "near_id", "near_line", "word", "asks"])


def _lines(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    lines = np.zeros(len(doc), LINE)
    lines["doc_id"], lines["line"] = doc, line
    return lines


def _repeats(table: pa.Table) -> pa.Table:
    """Lines that are not the first with their set."""
    doc, line, sets = _read(table, "doc", "line", "set")
    order = np.lexsort((line, doc, sets))
    again = order[1:][sets[order][1:] == sets[order][:-1]]
    return _found(REPEAT, _lines(doc[again], line[again]))


def _pairs(table: pa.Table) -> list[pa.Table]:
    """For every set, as its first line, the likeliest earlier line, and the groups in which there may be others."""
    columns = _read(table, "word", "size", "set", "doc", "line", "place", "low", "high")
    order = np.lexsort((columns[4], columns[3], columns[2], columns[1], columns[0]))
    word, size, sets, doc, line, place, low, high = (c[order] for c in columns)
    # a set is told by its signature and some more bits
    new = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in (word, size, sets, low, high)], axis=0)]) if len(word) else np.zeros(0, bool)
    word, size, doc, line, place, low, high = (c[new] for c in (word, size, doc, line, place, low, high))
    # a number for every line, in the order of documents
    order = np.lexsort((line, doc))
    number = np.empty(len(doc), np.int64)
    if len(doc):
        number[order] = np.cumsum(np.concatenate([[0], (doc[order][1:] != doc[order][:-1]) | (line[order][1:] != line[order][:-1])]))
    lines = np.zeros(number.max(initial=-1) + 1, LINE)
    lines["doc_id"][number], lines["line"][number] = doc, line

    group = np.cumsum(np.concatenate([[0], word[1:] != word[:-1]])) if len(word) else np.zeros(0, np.int64)
    large = np.bincount(group)[group] > GROUP
    shared, count = np.zeros(len(word), bool), np.zeros(len(word), np.int64)
    least, near = np.full(len(word), 1 << 30), np.full(len(word), -1)
    for left, right, differ in similar_sets(word, size, place, low, high, large):
        shared[left] = shared[right] = True
        for row, other in ((left, right), (right, left)):
            later = number[row] > number[other]
            row, other, apart = row[later], number[other[later]], differ[later]
            count[row] += 1
            better = apart < least[row]
            least[row[better]], near[row[better]] = apart[better], other[better]
    # of all words of a line, the one with the likeliest
    some = np.flatnonzero(count)
    some = some[np.lexsort((near[some], least[some], number[some]))]
    first = some[np.concatenate([[True], number[some][1:] != number[some][:-1]])] if len(some) else some
    likeliest = np.full(len(lines), -1)
    likeliest[number[first]] = near[first]

    asks = large | (count > 1) | (count == 1) & (near != likeliest[number])
    member = (shared | large) & (np.bincount(group, asks)[group] > 0)
    return [
        _found(ASK, lines[np.unique(number[shared | large])]),
        _found(PAIR, lines[number[first]], lines[near[first]]),
        _found(MEMBER, lines[number[member]], word=word[member], asks=asks[member]),
    ]


def _join_part(table: pa.Table) -> pa.Table:
    has = {c: table.column(c).is_valid() for c in ("set", "word")}
    passed, lines, words = (
        table.filter(pc.invert(has["set"])), table.filter(pc.and_not(has["set"], has["word"])), table.filter(has["word"]),
    )
    return pa.concat_tables([_found(REPEAT, _lines(*_read(passed, "doc", "line"))), _repeats(lines), *_pairs(words)])


def _fetch_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the lines that are asked for, sorted."""
    for batch in arrays.slices(batches, "text"):
        lines = Lines(batch.column("text"))
        asked = batch.column("lines")
        doc, number = np.repeat(np.arange(len(batch)), np.diff(asked.offsets.to_numpy())), asked.flatten().to_numpy()
        chosen = np.flatnonzero(np.isin(lines.doc.astype(np.int64) << 32 | lines.line, doc << 32 | number))
        words = [lines.words[lines.bounds[i] : lines.bounds[i + 1]].view(np.int64) for i in chosen]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(lines.doc[chosen])), pa.array(lines.line[chosen]), pa.array(words, pa.list_(pa.int64()))],
            ["doc_id", "line", "words"],
        )


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``length`` whole numbers from every start on, one after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _resemble(left: np.ndarray, right: np.ndarray, first: np.ndarray, size: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which pairs of rows are alike; ``words`` are small numbers, those of row i start at ``first[i]``."""
    alike, total = np.zeros(len(left), bool), size[left] + size[right]
    for some in np.split(np.arange(len(left)), np.flatnonzero(np.diff(np.cumsum(total) // WORDS)) + 1):
        pair = np.arange(len(some))
        keys = [np.repeat(pair, size[side[some]]) << 32 | words[_ranges(first[side[some]], size[side[some]])] for side in (left, right)]
        keys = np.sort(np.concatenate(keys))
        common = np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(some))
        alike[some] = 100 * common >= PERCENT * (total[some] - common)
    return alike


def _search_cells(table: pa.Table) -> pa.Table:
    """Lines that ask and resemble an earlier line of their cell."""
    table = table.combine_chunks()
    doc, line, word, cell, asks = (table.column(c).to_numpy() for c in ("doc_id", "line", "word", "cell", "asks"))
    column = pa.concat_arrays(table.column("words").chunks)
    size, hashes = pc.list_value_length(column).to_numpy().astype(np.int64), column.flatten().to_numpy()
    first = np.cumsum(size) - size
    low, high = signatures(hashes.view(np.uint64), first)
    words = np.unique(hashes, return_inverse=True)[1]
    number = np.unique(_lines(doc, line), return_inverse=True)[1]
    order = np.lexsort((cell, word))
    group = np.empty(len(word), np.int64)
    group[order] = np.cumsum(np.concatenate([[0], (word[order][1:] != word[order][:-1]) | (cell[order][1:] != cell[order][:-1])]))

    # earlier lines of each cell by size, and for every line that asks the stretch of sizes that fit
    held = np.flatnonzero(~asks)
    held = held[np.lexsort((number[held], size[held], group[held]))]
    key = group[held] << 32 | size[held]
    row = np.flatnonzero(asks)
    at = np.searchsorted(key, group[row] << 32 | -(-PERCENT * size[row] // 100))
    end = np.searchsorted(key, group[row] << 32 | 100 * size[row] // PERCENT, "right")
    found, open_, width = np.zeros(len(row), bool), np.flatnonzero(at < end), 1
    while len(open_):
        for start in range(0, len(open_), max(1, PAIRS // width)):
            some = open_[start : start + max(1, PAIRS // width)]
            length = np.minimum(end[some] - at[some], width)
            asking, other = np.repeat(some, length), held[_ranges(at[some], length)]
            at[some] += length
            mine = row[asking]
            total = size[mine] + size[other]
            differ = np.bitwise_count(low[mine] ^ low[other]).astype(np.int64) + np.bitwise_count(high[mine] ^ high[other])
            kept = (number[other] < number[mine]) & (differ <= total - 2 * -(-PERCENT * total // (100 + PERCENT)))
            asking, mine, other = asking[kept], mine[kept], other[kept]
            found[asking[_resemble(mine, other, first, size, words)]] = True
        open_ = open_[~found[open_] & (at[open_] < end[open_])]
        width = min(2 * width, PAIRS)
    return pa.table([pa.array(doc[row[found]]), pa.array(line[row[found]])], ["doc_id", "line"])


def _deal_cells(members: DataFrame, decided: DataFrame, sets: DataFrame) -> DataFrame:
    """Undecided lines and the earlier ones that share a word with them, so that each of the first meets each of the others in a cell."""
    line = ["doc_id", "line"]
    undecided = members.filter("asks").select(*line).distinct().join(decided, line, "left_anti").withColumn("open", F.lit(True))
    rows = members.join(undecided, line, "left").withColumn("asks", F.col("asks") & F.col("open").isNotNull()).drop("open")
    cells = lambda n: F.ceil(n / CELL).cast("int")
    at = F.col("doc_id").cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line")  # grows with documents and lines
    groups = rows.groupBy("word").agg(
        cells(F.count_if("asks")).alias("down"), cells(F.count("*")).alias("across"), F.min(at).alias("first"), F.max(F.when(F.col("asks"), at)).alias("last")
    ).filter("down > 0")
    # only a line with an earlier one asks, and only one with a later one that asks is looked at
    holds, searches = at < F.col("last"), F.col("asks") & (at > F.col("first"))
    place = lambda n: F.pmod(F.xxhash64(*line), F.col(n)).cast("int")
    copy = lambda asks, i, j: F.struct(F.lit(asks).alias("asks"), (i * F.col("across") + j).cast("int").alias("cell"))
    held = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda i: copy(False, i, place("across")))
    asking = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda j: copy(True, place("down"), j))
    copies = F.explode(F.flatten(F.array_compact(F.array(F.when(holds, held), F.when(searches, asking))))).alias("copy")
    dealt = rows.join(groups, "word").filter(holds | searches).join(sets, line).select(*line, "word", "words", copies).select(*line, "word", "words", "copy.*")
    return dealt.withColumn("part", F.pmod(F.xxhash64("word", "cell"), F.lit(parts(members.sparkSession))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and the ``lines`` (sorted 0-based numbers) that resemble an earlier line, for documents that have any.

    Earlier means a smaller doc_id, or the same one and a smaller line number.
    """
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(word_frequencies(docs))  # BUCKETS counters
    dealt = docs.mapInArrow(_deal_lines(parts(spark), rarity), "part INT, " + ", ".join(f"{c} BINARY" for c in _PACKED))
    found = stored(dealt.groupBy("part").applyInArrow(_join_part, FOUND), "lines")
    asked = found.filter(F.col("kind") == ASK).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    sets = docs.join(asked, "doc_id").select("doc_id", "text", "lines")
    sets = stored_by(sets.mapInArrow(_fetch_sets, "doc_id LONG, line INT, words ARRAY<LONG>"), ["doc_id", "line"], "sets")
    near = sets.select(F.col("doc_id").alias("near_id"), F.col("line").alias("near_line"), F.col("words").alias("near_words"))

    def alike(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("words", "near_words"))
        enough = 100 * common >= PERCENT * (F.size("words") + F.size("near_words") - common)
        pairs = pairs.select("doc_id", "line", "near_id", "near_line").distinct()
        return pairs.join(sets, ["doc_id", "line"]).join(near, ["near_id", "near_line"]).filter(enough).select("doc_id", "line").distinct()

    pairs = found.filter(F.col("kind") == PAIR)
    later = stored(alike(pairs), "later")
    # where no part's likeliest earlier line is one, all others are looked at
    again = found.filter(F.col("kind") == REPEAT).select("doc_id", "line")
    members = found.filter(F.col("kind") == MEMBER).select("doc_id", "line", "word", "asks")
    others = _deal_cells(members, later.union(again), sets).groupBy("part").applyInArrow(_search_cells, "doc_id LONG, line INT")
    removed = again.union(later).union(others).groupBy("doc_id")
    return stored(removed.agg(F.sort_array(F.collect_set(F.col("line").cast("long"))).alias("lines")), "removed")


def dedupe_lines(docs: DataFrame, listed: str = "lines_removed") -> DataFrame:
    """Documents whose ``text`` has lost every line that resembles an earlier one; the column ``listed`` has their numbers.

    Lines end with a line feed.  Lines without words, and with them empty and null texts, stay
    as they are.  Other columns stay; one named like ``listed`` is
    replaced.  Where ids are missing or repeat, every row is a document of its own.
    """
    rows, row_key = row_keys(docs)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    key = F.col(row_key).cast("long").alias("doc_id")
    dealt = stored_by(rows.select(key, *(F.col(f"`{c}`").alias(name) for c, name in names.items())), "doc_id", "documents")
    text = next(name for c, name in names.items() if c.lower() == "text")
    removed = repeated_lines(dealt.select("doc_id", F.col(text).alias("text"))).withColumnRenamed("lines", "removed")
    lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed").cast("array<int>"))
    # both arrays are made once for a text, not once for a line
    both = F.array(F.struct(lines.alias("lines"), kept.alias("kept")))
    left = F.get(F.transform(both, lambda t: F.array_join(F.transform(t["kept"], lambda i: F.get(t["lines"], i)), "\n")), F.lit(0))
    return dealt.join(removed, "doc_id", "left").select(
        *(
            (F.when(F.col("removed").isNull(), F.col(name)).otherwise(left) if name == text else F.col(name)).alias(c)
            for c, name in names.items() if c.lower() != listed.lower()
        ),
        F.coalesce("removed", F.array().cast("array<long>")).alias(listed),
    )


def document_lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines: doc_id, text, lines_removed."""
    return dedupe_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
