"""Toxicity scores from a learned word list that also catches misspellings.

Labelled documents yield words and word stems that occur almost only in toxic text. They form a
trie. A Levenshtein automaton, intersected with it, accepts their misspellings by one edit; its
states are built when a text first needs them. Terms inside quotation marks count for less than
those addressed to the reader. A logistic curve over the counts gives the score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.llm.storage import leaving_no_memory

#: The most labelled documents that are read to learn terms and weights, picked by a hash of their ids.
FIT_ROWS = 20_000
#: Terms have to be this many times as frequent in toxic documents as in others ...
LIFT = 20.0
#: ... and be in three toxic documents at least. They also have to be in this part of toxic documents,
#: or in so many that chance explains them with this probability at most.
SUPPORT, CHANCE = 0.02, 1e-6
STEM, LONGEST = 4, 24
#: Words this long may be misspelled by one edit. Shorter ones and stems have too many neighbours.
FUZZY_LENGTH = 5
#: What a misspelled term and a quoted term count for, beside 1 for a plain one.
MISSPELLED, QUOTED = 0.8, 0.2
#: Characters before and after a term in which quotation marks are looked for.
WINDOW = 120
KNOWN_WORDS = 200_000
WORDS = re.compile(r"[^\W_]+")
OPENING, CLOSING = "“„«‹", "”“»›"


class Lexicon:
    """A trie of words and stems, walked together with a Levenshtein automaton of one edit."""

    def __init__(self, terms: list[tuple[str, bool]]):
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[bool, bool]] = {}
        for term, stem in terms:
            node = 0
            for c in term:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            self.ends[node] = stem, not stem and len(term) >= FUZZY_LENGTH
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.value: list[float] = []
        self.stem_found: list[bool] = []
        self.clean: set[str] = set()
        self.toxic: dict[str, float] = {}
        self.start = self.state({(0, 0)})

    def state(self, positions: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits so far); a letter may also be missing from the text."""
        full = positions | {(child, 1) for node, edits in positions if not edits for child in self.next[node].values()}
        key = frozenset(p for p in full if not (p[1] and (p[0], 0) in full))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            ends = [(edits, *self.ends[node]) for node, edits in key if node in self.ends]
            exact = any(not edits for edits, _, _ in ends)
            self.value.append(1.0 if exact else MISSPELLED if any(fuzzy for _, _, fuzzy in ends) else 0.0)
            self.stem_found.append(any(stem and not edits for edits, stem, _ in ends))
        return self.numbers[key]

    def step(self, state: int, c: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if c in self.next[node]:
                after.add((self.next[node][c], edits))
            if not edits:
                after.add((node, 1))
                after |= {(child, 1) for child in self.next[node].values()}
        self.steps[state][c] = found = self.state(after) if after else -1
        return found

    def look_up(self, word: str) -> float:
        state = self.start
        for c in word:
            known = self.steps[state].get(c)
            state = self.step(state, c) if known is None else known
            if state < 0:
                return 0.0
            if self.stem_found[state]:
                return 1.0
        return self.value[state]

    def hits(self, text: str | None) -> tuple[float, float, int]:
        """Summed values of plain and of quoted terms, and the number of words."""
        low = (text or "").lower()
        words = WORDS.findall(low)
        distinct = set(words)
        if len(self.clean) > KNOWN_WORDS:
            self.clean.clear()
        for word in distinct - self.clean:
            if word not in self.toxic:
                if value := self.look_up(word):
                    self.toxic[word] = value
                else:
                    self.clean.add(word)
        plain = quoted = 0.0
        if not distinct.isdisjoint(self.toxic):
            for match in WORDS.finditer(low):
                if value := self.toxic.get(match[0]):
                    if in_quotes(low, *match.span()):
                        quoted += value
                    else:
                        plain += value
        return plain, quoted, len(words)


def in_quotes(text: str, start: int, end: int) -> bool:
    """Whether a quotation opens shortly before the span, and closes shortly after it."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    # A straight mark opens when text follows it directly, and closes when text precedes it.
    opened = max(before.rfind(c) for c in OPENING)
    closed = max(before.rfind(c) for c in CLOSING if c not in OPENING)
    if opened > closed and any(c in after for c in CLOSING):
        return True
    last = before.rfind('"')
    opens = last >= 0 and (last == 0 or before[last - 1] in " \n\t(") and before[last + 1 : last + 2] not in (" ", "\n")
    return opens and '"' in after


def learned_terms(words: DataFrame, toxic_docs: int, clean_docs: int) -> list[tuple[str, bool]]:
    """Words and stems that mark toxic text, from document counts.

    ``words`` holds ``word, toxic, clean, ways``; the last counts the distinct surroundings in which toxic
    documents use a word, so that copies of one document are no evidence for its rarer words.
    """
    starts = words.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.least(F.length("word"), F.lit(LONGEST)) - STEM, F.lit(0))),
                              lambda n: F.col("word").substr(F.lit(1), n + STEM))).alias("start"), "word", "toxic", "clean", "ways")
    whole = F.col("word") == F.col("start")
    counts = starts.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("ways").alias("ways"), F.sum(F.when(whole, F.col("toxic")).otherwise(0)).alias("whole"))
    least = max(3, math.ceil(SUPPORT * toxic_docs))
    rate = (F.col("toxic") + 0.5) / (toxic_docs + 1) * (clean_docs + 1) / (F.col("clean") + 0.5)
    # Chernoff's bound on how likely as many of a start's documents are toxic if it says nothing about them.
    held, share = F.col("ways") + F.col("clean"), toxic_docs / max(1, toxic_docs + clean_docs)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (held * expected))).otherwise(0.0)
    sure = part(F.col("ways"), share) + part(F.col("clean"), 1 - share) >= -math.log(CHANCE)
    often = (F.col("toxic") >= least) | ((F.col("ways") >= 3) & sure)
    # The starts come from FIT_ROWS documents at most, however large the corpus is.
    marks = {r["start"]: (r["toxic"], r["whole"]) for r in counts.where(often & (rate >= LIFT)).collect()}
    following = defaultdict(list)
    for start in marks:
        following[start[:-1]].append(start)
    terms = set()
    for start in marks:
        if start[:-1] in marks:
            continue
        while longer := [s for s in following.get(start, ()) if marks[s][0] >= 0.95 * marks[start][0]]:
            start = longer[0]
        terms.add((start, marks[start][1] < 0.95 * marks[start][0]))
    return sorted(terms)


def features(plain: np.ndarray, quoted: np.ndarray, words: np.ndarray) -> np.ndarray:
    total = plain + QUOTED * quoted
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(1000 * total / np.maximum(words, 50))], 1)


def fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a weak pull towards 0 and no negative evidence."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(curve, x.T @ (p - y) + 0.1 * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, a score from 0 to 1 for each whole text.

    Learns from up to ``FIT_ROWS`` rows of ``labels`` (``doc_id``, ``toxic``) that aren't null;
    the score depends on the text alone. Null and empty texts score as texts without any toxic
    term. Without toxic labels every score is 0. An existing column of that name is replaced.
    """
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(FIT_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    @leaving_no_memory
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORDS.findall((text or "").lower())
                first = {w: k for k, w in reversed([*enumerate(words)])}
                near = lambda k: " ".join(words[max(0, k - 3) : k + 4]) if toxic == 1 else None
                rows += [(w, int(toxic == 1), int(toxic != 1), near(k)) for w, k in first.items()]
                rows.append(("", int(toxic == 1), int(toxic != 1), None))
            yield pd.DataFrame(rows, columns=["word", "toxic", "clean", "near"])

    words = sample.mapInPandas(counted, "word string, toxic long, clean long, near string").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_distinct("near").alias("ways"))
    words = words.persist()
    try:
        all_docs = words.where("word = ''").first()
        terms = learned_terms(words.where("word != ''"), all_docs["toxic"], all_docs["clean"]) if all_docs else []
    finally:
        words.unpersist()

    lexicon = Lexicon(terms) if terms else None

    @leaving_no_memory
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*lexicon.hits(t), y == 1) for t, y in zip(batch["text"], batch["toxic"])], columns=["plain", "quoted", "words", "toxic"])

    if lexicon is None:
        return docs.withColumn(column, F.lit(0.0))
    known = sample.mapInPandas(measured, "plain double, quoted double, words long, toxic boolean").toPandas()  # FIT_ROWS at most
    weights = fitted(features(*(known[c].to_numpy(float) for c in ("plain", "quoted", "words"))), known["toxic"].to_numpy(float))

    @F.pandas_udf("double")
    @leaving_no_memory
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([lexicon.hits(t) for t in texts], float).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(features(*found.T) @ weights, -30, 30))))

    return docs.withColumn(column, scored("text"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all ids, set aside for measuring accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0
