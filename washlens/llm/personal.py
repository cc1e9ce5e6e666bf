"""Personal data in text, and the words that give its owner away.

Addresses, cards and phone numbers are found by their form. The other words of the same texts are then
judged by what the whole corpus tells: how uncertain is it still, once a text is known to hold the
word, whether it holds one particular address or number? Words that leave less than ``LEFT`` bits of
uncertainty, and took at least ``GAINED`` bits away, are revealing wherever they stand in a text with
that entity: numbers are generalised, others removed. A word that occurs nowhere else but in the one
text that mentions an entity reveals it; a word that most texts use without the entity doesn't.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.llm.storage import stored

#: Bits of uncertainty about an entity that a word must leave, and those that it may take away.
LEFT, GAINED = 1.0, 1.0
#: Distinct words that a task counts before it hands the counts on.
COUNTED = 500_000
KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
SPAN = "struct<kind:string,start:int,end:int,value:string>"
REVEALING = "array<struct<start:int,end:int,replacement:string>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with what may stand before and after it; long runs of letters are passed over once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = start < at and DOMAIN.match(text, at)
        if match:
            yield start, match.end()
            done = match.end()
        else:
            done = at + 1
        at = text.find("@", done)


LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits(value: str) -> str:
    return "".join(c for c in value if c in "0123456789")


def entities(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) in code points, by kind and then position."""
    found = [("email", s, e) for s, e in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15] if "+" in text else []
    return [(k, s, e, text[s:e]) for k, s, e in found]


def entity_names(found: list[tuple[str, int, int, str]]) -> list[str]:
    """Each entity once, however it is written."""
    return sorted({f"{kind}:{value.lower() if kind == 'email' else digits(value)}" for kind, _, _, value in found})


def terms(text: str | None) -> set[str]:
    return {w.lower() for w in WORD.findall(text or "")}


def document_counts(docs: DataFrame) -> DataFrame:
    """``term, texts``: in how many texts each word occurs, over all of ``docs``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        table = lambda: pd.DataFrame({"term": pd.Series(list(seen), dtype=object), "texts": list(seen.values())})
        for batch in batches:
            for text in batch["text"]:
                seen.update(terms(text))
                if len(seen) >= COUNTED:
                    yield table()
                    seen.clear()
        yield table()

    return docs.select("text").mapInPandas(counted, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))


def revealing_terms(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``row, terms``: the words of each text that reveal one of its entities.

    ``texts`` holds ``row, text, names`` for the texts with entities, ``docs`` the whole corpus.
    Words that occur in exactly the same texts reveal the same, and so are counted as one; likewise
    entities. A long list of people that is copied a few times then counts a few pairs, not each name
    with each address.
    """

    @F.pandas_udf("array<string>")
    def distinct_terms(column: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms(t)) for t in column], dtype=object)

    same = F.bit_xor(F.xxhash64("row"))
    total = docs.count()
    named = texts.select("row", F.explode("names").alias("entity"))
    of_entity = named.groupBy("entity").agg(F.count("*").alias("entity_texts"), same.alias("entity_set"))
    owners = stored(named.join(of_entity, "entity").select("row", "entity_texts", "entity_set").distinct(), "entities")
    most = owners.agg(F.max("entity_texts")).first()[0] or 0
    # Most texts with a revealing word hold the entity, so words far more common than any entity can't reveal one.
    rare = document_counts(docs).where(F.col("texts") < F.lit(most) * 2**LEFT)
    words = texts.select("row", F.explode(distinct_terms("text")).alias("term"))
    of_term = words.groupBy("term").agg(same.alias("term_set")).join(rare, "term")
    held = stored(words.join(of_term, "term"), "words")
    kinds = ["texts", "term_set", "entity_texts", "entity_set"]
    pairs = held.select("row", "texts", "term_set").distinct().join(owners, "row").where(F.col("texts") < F.col("entity_texts") * 2**LEFT)
    pairs = stored(pairs, "pairs")
    left = F.log2(F.col("texts") / F.col("both"))
    gained = F.log2(F.lit(float(total)) / F.col("entity_texts")) - left
    telling = pairs.groupBy(*kinds).agg(F.count("*").alias("both")).where((left < LEFT) & (gained >= GAINED))
    told = pairs.join(telling.select(*kinds), kinds, "left_semi").select("row", "texts", "term_set").distinct()
    return held.join(told, ["row", "texts", "term_set"]).groupBy("row").agg(F.collect_list("term").alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, entities, revealing``.

    ``entities`` holds (kind, start, end, value), ``revealing`` (start, end, replacement), both in
    code points with exclusive ends and outside each other. Null and empty texts have neither, and an
    empty table gives no rows. Long texts are read whole. Repeated rows count as texts of their own.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = entities(text or "")
                rows.append((doc_id, text if found else None, found, entity_names(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "entities", "names"])

    @F.pandas_udf(REVEALING)
    def placed(texts: pd.Series, found: pd.Series, revealing: pd.Series) -> pd.Series:
        out = []
        for text, spans, told in zip(texts, found, revealing):
            places, told = [], set(told if told is not None else ())
            taken = sorted((s["start"], s["end"]) for s in spans) if told else []
            done = 0
            for m in WORD.finditer(text) if told else ():
                while done < len(taken) and taken[done][1] <= m.start():
                    done += 1
                if m[0].lower() in told and (done == len(taken) or taken[done][0] >= m.end()):
                    places.append({"start": m.start(), "end": m.end(), "replacement": "[number]" if m[0].isdecimal() else ""})
            out.append(places)
        return pd.Series(out, dtype=object)

    raw = docs.select("doc_id", "text").mapInPandas(scanned, f"doc_id long, text string, entities array<{SPAN}>, names array<string>")
    base = stored(raw.withColumn("row", F.monotonically_increasing_id()), "personal")
    told = revealing_terms(base.where("size(names) > 0"), docs)
    return base.join(told, "row", "left").select("doc_id", "entities", placed("text", "entities", "terms").alias("revealing"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with entities replaced by their kind and revealing words generalised or removed.

    Expects each ``doc_id`` once. Rows with a null id keep their text.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, found: pd.Series, words: pd.Series) -> pd.Series:
        out = []
        for text, spans, near in zip(texts, found, words):
            cuts = [(s["start"], s["end"], f"[{s['kind']}]") for s in spans] if spans is not None else []
            cuts += [(s["start"], s["end"], s["replacement"]) for s in near] if near is not None else []
            done, parts = 0, []
            for start, end, instead in sorted(cuts):
                if start >= done:
                    parts += [text[done:start], instead]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if cuts else text)
        return pd.Series(out, dtype=object)

    found = find_personal_data(docs).where("size(entities) > 0").withColumnsRenamed({"entities": "_entities", "revealing": "_revealing"})
    joined = docs.join(found, "doc_id", "left").withColumn("text", cleaned("text", "_entities", "_revealing"))
    return joined.select(docs.columns)


def personal_digests(found: DataFrame) -> DataFrame:
    """Per document: entities of each kind, a digest of their spans, and all spans as text."""
    written = F.array_join(F.transform("entities", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    near = F.array_join(F.transform("revealing", lambda s: F.concat_ws(":", F.lit("revealing"), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.concat_ws(",", F.when(written != "", written), F.when(near != "", near))
    return found.select("doc_id", *map(count, KINDS), F.sha2(written, 256).alias("base_sha256"), spans.alias("spans"))
