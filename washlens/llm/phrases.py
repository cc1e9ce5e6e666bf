"""Phrase collocations: fixed sequences of words that occur together far more often than apart.

Every run of up to ``LONGEST`` words gets a Rabin-Karp fingerprint, taken from prefix polynomials
over the words' hashes. Spark adds up equal fingerprints and keeps one document that holds each.
Only the frequent ones are spelled out, by looking them up in that document. A second hash of the
words travels along. Where it shows that different phrases share a fingerprint, those are counted
again by their text.

The first of two passes counts pairs of words. The second skips longer phrases that contain a rare
pair, since they can't be frequent. It knows the frequent pairs from a bit map of bounded size.
When that fills up, it skips less; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washlens.llm.storage import small_or_shuffled, stored

#: Longest phrase, in words.
LONGEST = 4
#: What ends a piece of text; phrases don't reach across.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for such an end among the words. This byte never occurs in UTF-8.
BREAK = b"\xff"
TO_BREAK = bytes.maketrans(ENDS, BREAK * len(ENDS))
#: Base of the polynomials and its inverse, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text that a task splits into words at once.
BLOCK_BYTES = 2_000_000
#: Pairs of words that a task adds up at once.
GATHERED = 4_000_000
#: Bits of the map of frequent pairs: so many for each pair, within these bounds (128 MB at most).
BITS_PER_PAIR, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 30
#: Shared fingerprints that one pass over the texts can tell apart.
RECOUNTED = 1_000_000


def words_of(text: bytes | None) -> list[bytes]:
    """A text's words, A-Z lower-cased, with ``BREAK`` between and after its pieces."""
    return (text or b"").lower().translate(TO_BREAK).replace(BREAK, b" \xff ").split() + [BREAK]


class Block:
    """The words of some texts and the fingerprints of their phrases."""

    def __init__(self, texts: list[bytes | None], langs: list[str], bits: int):
        lists = [words_of(t) for t in texts]
        self.words = [w for words in lists for w in words]
        self.row = np.repeat(np.arange(len(lists)), [len(words) for words in lists])
        distinct = {word: k for k, word in enumerate(dict.fromkeys(self.words))}
        word = np.fromiter(map(distinct.__getitem__, self.words), np.int32, len(self.words))
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, distinct)), np.uint64).reshape(-1, 2)[word]
        self.lang = np.fromiter((xxhash.xxh3_64_intdigest(x.encode()) for x in langs), np.uint64)[self.row]
        powers = np.full(len(self.words), BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self.prefixes = np.zeros((2, len(self.words) + 1), np.uint64)
        np.cumsum(digests.T * powers, axis=1, out=self.prefixes[:, 1:])
        inverse = np.full(len(self.words), INVERSE, np.uint64)
        inverse[0] = 1
        self.scale = np.multiply.accumulate(inverse)
        self.breaks = np.concatenate([[0], np.cumsum(word == distinct[BREAK])])
        self.bits = np.uint64((1 << bits) - 1)

    def starts(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start. The empty phrase occurs once at every word."""
        reach = max(size, 1)
        return np.flatnonzero(self.breaks[reach:] == self.breaks[:-reach])

    def prints(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints of the phrases there, which differ by language, and their second hashes."""
        sums = (self.prefixes[:, starts + size] - self.prefixes[:, starts]) * self.scale[starts]
        mixed = (sums[0] + self.lang[starts] + np.uint64(size)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xC4CEB9FE1A85EC53)
        mixed ^= mixed >> np.uint64(29)
        return (mixed & self.bits).view(np.int64), ((sums[1] + self.lang[starts]) >> np.uint64(33)).astype(np.int32)

    def spelled(self, start: int, size: int) -> str:
        return b" ".join(self.words[start : start + size]).decode()


def blocks(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[tuple[pd.DataFrame, Block]]:
    """The rows in groups of about ``BLOCK_BYTES`` of text, each with its phrases."""
    for batch in batches:
        sizes = batch["text"].map(lambda t: len(t or b"") + 1).cumsum()
        for _, rows in batch.groupby(sizes // BLOCK_BYTES):
            yield rows, Block(list(rows["text"]), list(rows["lang"]), bits)


class PairMap:
    """The frequent pairs as a bit map. It may hold others by chance but lacks none."""

    def __init__(self, pairs: DataFrame):
        wanted = BITS_PER_PAIR * pairs.count()
        self.size = LEAST_BITS
        while self.size < min(wanted, MOST_BITS):
            self.size *= 2
        # Spark numbers bits from 1, in maps of 32,768.
        place = F.col("print").bitwiseAND(self.size - 1) + 1
        maps = pairs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.bytes = np.zeros(self.size // 8, np.uint8)
        for row in maps.toLocalIterator():
            self.bytes[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        place = prints & (self.size - 1)
        return (self.bytes[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0


def frequent_pairs(texts: DataFrame, least: int, bits: int) -> DataFrame:
    """``print``: fingerprints of the word pairs that occur ``least`` times or more."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (block.prints(block.starts(2), 2)[0] for _, block in blocks(batches, bits))
        gathered: list[np.ndarray] = []
        for some in chain(every, [None]):
            if some is None or sum(map(len, gathered)) > GATHERED:
                prints, n = np.unique(np.concatenate([*gathered, np.zeros(0, np.int64)]), return_counts=True)
                yield pd.DataFrame({"print": prints, "n": n})
                gathered = []
            gathered.append(some)

    counts = texts.select("text", "lang").mapInPandas(counted, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select("print")


def frequent_prints(texts: DataFrame, least: int, bits: int) -> DataFrame:
    """``print, n, doc_id, clear``: frequent fingerprints, one document with each, and whether one phrase has it alone."""
    pairs = texts.sparkSession.sparkContext.broadcast(PairMap(stored(frequent_pairs(texts, least, bits), "pairs")))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, block in blocks(batches, bits):
            ids = rows["doc_id"].to_numpy()
            able = np.zeros(len(block.words), bool)
            starts = block.starts(2)
            able[starts] = pairs.value.holds(block.prints(starts, 2)[0])
            for size in range(LONGEST + 1):
                starts = block.starts(size)
                for k in range(size - 1):
                    starts = starts[able[starts + k]]
                if not len(starts):
                    continue
                prints, check = block.prints(starts, size)
                order = np.argsort(prints, kind="stable")
                prints, check = prints[order], check[order]
                first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
                yield pd.DataFrame({
                    "print": prints[first],
                    "n": np.diff(np.append(first, len(prints))),
                    "low": np.minimum.reduceat(check, first),
                    "high": np.maximum.reduceat(check, first),
                    "doc_id": ids[block.row[starts[order[first]]]],
                })

    # The smallest id, so that many phrases are looked up in few documents.
    sums = texts.mapInPandas(found, "print long, n long, low int, high int, doc_id long").groupBy("print").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("doc_id").alias("doc_id")
    )
    return sums.where(F.col("n") >= least).select("print", "n", "doc_id", (F.col("low") == F.col("high")).alias("clear"))


def spell_out(texts: DataFrame, prints: DataFrame, bits: int) -> DataFrame:
    """``lang, phrase, size, n`` of fingerprints that one phrase has alone, read from the documents named."""
    wanted = prints.groupBy("doc_id").agg(F.collect_list("print").alias("prints"), F.collect_list("n").alias("counts"))
    held = texts.join(small_or_shuffled(stored(prints.select("doc_id").distinct(), "holders")), "doc_id", "left_semi")

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, lang, prints, counts in zip(batch["text"], batch["lang"], batch["prints"], batch["counts"]):
                block, n_of = Block([text], [lang], bits), dict(zip(prints, counts))
                for size in range(LONGEST + 1):
                    starts = block.starts(size)
                    found, first = np.unique(block.prints(starts, size)[0], return_index=True)
                    out += [(lang, block.spelled(starts[i], size), size, n_of[p]) for p, i in zip(found.tolist(), first) if p in n_of]
            yield pd.DataFrame(out, columns=["lang", "phrase", "size", "n"])

    # An id may bring several documents; those with the phrase all say the same.
    return held.join(wanted, "doc_id").mapInPandas(spelled, "lang string, phrase string, size int, n long").distinct()


def recount(texts: DataFrame, prints: np.ndarray, least: int, bits: int) -> DataFrame:
    """``lang, phrase, size, n`` of frequent phrases with these fingerprints, counted by their text."""
    wanted = texts.sparkSession.sparkContext.broadcast(np.sort(prints))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, block in blocks(batches, bits):
            langs, out = list(rows["lang"]), []
            for size in range(LONGEST + 1):
                starts = block.starts(size)
                found = block.prints(starts, size)[0]
                at = np.minimum(np.searchsorted(wanted.value, found), len(wanted.value) - 1)
                out += [(langs[block.row[i]], block.spelled(i, size), size) for i in starts[wanted.value[at] == found]]
            yield pd.DataFrame(out, columns=["lang", "phrase", "size"]).value_counts().rename("n").reset_index()

    counts = texts.mapInPandas(counted, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, least: int = 30, bits: int = 64) -> DataFrame:
    """``lang, phrase, size, n``: every phrase of up to ``LONGEST`` words that a language holds ``least`` times.

    ``n`` counts all occurrences, overlapping ones too. The empty phrase stands for a language's
    words. ``bits`` is the length of fingerprints; short ones collide more often but change no result.
    """
    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    prints = stored(frequent_prints(texts, least, bits), "prints")
    tables = [spell_out(texts, prints.where("clear"), bits)]
    shared = (row[0] for row in prints.where("NOT clear").select("print").toLocalIterator())
    while part := list(islice(shared, RECOUNTED)):
        tables.append(recount(texts, np.array(part, np.int64), least, bits))
    return stored(reduce(DataFrame.unionByName, tables), "phrases")


def part_of(start: Column, length: Column) -> Column:
    """A part of the phrase, by its words."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def wide(column: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Takes ``doc_id, text, lang``. Null texts are empty and null languages ``und``. A phrase has two to
    ``LONGEST`` words and occurs ``a`` times, ``least`` or more. Cut in two, its parts occur ``l`` and
    ``r`` times; ``score`` is two million times ``a / (l + r)``, rounded down, at the cut where that is
    lowest. ``n`` is the number of the language's words. Phrases that mostly occur inside one longer
    phrase (``percent`` of the time) are left out. Ties go to the more frequent phrase, then to the
    first in byte order. Repeated rows count each time, whole texts count whatever their length, and
    an empty table has no phrases.
    """
    phrases = frequent_phrases(docs, least)
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", part_of(F.lit(1), F.col("k"))).withColumn("rest", part_of(F.col("k") + 1, F.col("size")))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    counted = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    counted = counted.withColumn("scaled", wide("a") * 2_000_000).withColumn("parts", wide("l") + wide("r"))
    lowest = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("scaled div parts").alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = longer.select("lang", part_of(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = lowest.join(around, ["lang", "phrase"], "left").where(F.col("within").isNull() | (wide("within") * 100 < wide("a") * percent))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = alone.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    sizes = phrases.where("size = 0").select("lang", "n")
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
