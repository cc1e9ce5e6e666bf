"""Secrets in text, found by their form and by how random they look. DataFrame functions only.

Three known forms are searched as they are: assignments such as ``password=...``, access keys and
long hexadecimal strings. Any other long token is tested for randomness. Its encoding is inferred
from its characters. Tests of even use of the alphabet (chi-squared) and of its letters, of runs of letters
and of serial correlation then give one p-value under the assumption that the token is random. Words,
paths and names fail that assumption. How strict to be is set per length band over all tokens of
the corpus, so that at most ``MISSED`` of the tokens dismissed as ordinary are expected to be random.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washlens.llm.storage import free_name

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{24,}"
#: Lengths from which each band of tokens starts. The tests can't tell shorter tokens from text.
BANDS = (24, 32, 48, 80)
#: Expected share of random tokens among those dismissed.
MISSED = 0.05
#: p-values are counted in steps of a tenth of their natural logarithm, down to e^-40.
STEPS = 400
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
BASE58 = "".join(c for c in LOWER + UPPER + DIGITS if c not in "0OIl")
BASE62 = LOWER + UPPER + DIGITS
BASE64 = BASE62 + "+/"
#: Alphabets of hexadecimal, base32, base36 and larger encodings; the first that has all of a token's
#: characters is taken. A random token that a smaller alphabet happens to hold is random in that one too.
ALPHABETS = (
    DIGITS + LOWER[:6], DIGITS + UPPER[:6], LOWER + "234567", UPPER + "234567",
    LOWER + DIGITS, UPPER + DIGITS, BASE58, BASE62,
)


def found(text: Column, pattern: str, kind: str, value: int = 0, shortest: int = 0) -> Column:
    """Matches as an array of (start, end, kind, token), in code points, end exclusive.

    Splitting at the pattern gives the text between matches, hence their positions. Matches whose
    group ``value`` is shorter than ``shortest`` are dropped.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("token"),
    )
    none = F.array().cast("array<struct<start:int,end:int,kind:string,token:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["token"].alias("token"))
        fits = F.coalesce(F.length(piece["token"]) >= max(shortest, 1), F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(none)


def tail(z: Column) -> Column:
    """Upper tail of the normal distribution, within 0.0002."""
    z = F.greatest(F.lit(-8.0), F.least(z, F.lit(8.0)))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def randomness(token: Column) -> Column:
    """p-value of ``token`` under the assumption that it is random in its inferred encoding."""
    inferred = F.coalesce(*(F.when(token.rlike(f"^[{a}]+$"), F.lit(a)) for a in ALPHABETS), F.lit(BASE64))
    n = F.length(token).cast("double")
    plain = F.translate(token, "-_", "+/")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)

    def tested(x: Column, size: Column, mean: Column, letters: Column) -> Column:
        counts = F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda w: w == v)), F.lit(2.0)))
        uniform = (size / n * total(counts) - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))
        following = F.slice(x, 2, F.size(x) - 1)
        before = F.slice(x, 1, F.size(x) - 1)
        letter = lambda v: (v >= letters["start"]) & (v < letters["end"])
        high = total(F.transform(x, lambda v: letter(v).cast("double")))
        turns = total(F.zip_with(before, following, lambda v, w: (letter(v) != letter(w)).cast("double")))
        share = (letters["end"] - letters["start"]) / size
        balance = F.abs(high - n * share) / F.sqrt(n * share * (1 - share))
        mixed = once(high, lambda h: 2 * h * (n - h))
        runs = once(mixed, lambda m: (m / n - turns) / F.sqrt(F.greatest(m * (m - n) / (n * n * (n - 1)), F.lit(1e-9))))
        varied = F.greatest(total(F.transform(x, lambda v: (v - mean) * (v - mean))), F.lit(1e-9))
        serial = F.abs(total(F.zip_with(before, following, lambda v, w: (v - mean) * (w - mean))) / varied + 1 / n) * F.sqrt(n)
        # Only long runs speak against a token: keys may alternate, words don't.
        logs = F.log(once(uniform, tail)) + F.log(once(runs, tail)) + F.log(2 * once(serial, tail)) + F.log(2 * once(balance, tail))
        return once(-logs, lambda h: F.exp(-h) * (1 + h + h * h / 2 + h * h * h / 6))

    def encoded(alphabet: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(1), F.length(token)), lambda i: F.instr(alphabet, plain.substr(i, F.lit(1))) - 1.0)
        size = F.length(alphabet).cast("double")
        # Letters of the case that text is mostly written in stand together in every alphabet.
        own = F.when(alphabet.rlike("[a-z]"), F.regexp_extract(alphabet, "[a-z]+", 0)).otherwise(F.regexp_extract(alphabet, "[A-Z]+", 0))
        start = F.instr(alphabet, own) - 1.0
        letters = F.struct(start.alias("start"), (start + F.length(own)).alias("end"))
        return once(codes, lambda x: once(total(x) / n, lambda mean: once(letters, lambda a: tested(x, size, mean, a))))

    return once(inferred, encoded)


def random_tokens(text: Column) -> Column:
    """Long tokens that mix letters and digits, each with its p-value and length band."""
    mixed = F.filter(found(text, TOKEN, "random"), lambda s: s["token"].rlike("[0-9]") & s["token"].rlike("[A-Za-z]"))
    length = lambda s: s["end"] - s["start"]
    return F.transform(
        mixed,
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.least(F.floor(-10 * F.log(randomness(s["token"]))), F.lit(STEPS)).cast("int").alias("step"),
            sum((length(s) >= b).cast("int") for b in BANDS).alias("band"),
        ),
    )


def dismissal_steps(docs: DataFrame) -> dict[int, int]:
    """Per length band, the step of p-value from which tokens count as ordinary (Benjamini-Hochberg)."""
    tokens = docs.select(F.explode(random_tokens(F.col("text"))).alias("t")).select("t.band", "t.step")
    counts = tokens.groupBy("band", "step").count().collect()  # at most 4 bands of 401 steps
    cuts = {}
    for band in {r["band"] for r in counts}:
        mine = {r["step"]: r["count"] for r in counts if r["band"] == band}
        m = sum(mine.values())
        below = lambda s: sum(n for step, n in mine.items() if step >= s)
        cuts[band] = next((s for s in range(STEPS + 1) if math.exp(-s / 10) <= MISSED * below(s) / m), STEPS + 1)
    return cuts


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: an array of (start, end, kind), ordered by position.

    Kinds are assign, access, hex and random; spans of different kinds may overlap. Positions count
    code points and ends are exclusive. A null text has no secrets. An existing column of that name
    is replaced.
    """
    cuts = dismissal_steps(docs)
    limit = lambda band: F.coalesce(*(F.when(band == b, F.lit(c)) for b, c in sorted(cuts.items())), F.lit(STEPS + 1))
    text = F.coalesce("text", F.lit(""))
    plain = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    known = F.concat(found(text, ASSIGN, "assign", 2, 12), found(text, ACCESS, "access"), found(text, HEX, "hex"))
    random = F.filter(random_tokens(text), lambda s: s["step"] < limit(s["band"]))
    place = lambda s: F.when(s["kind"] == "assign", 0).when(s["kind"] == "access", 1).when(s["kind"] == "hex", 2).otherwise(3)
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(place(a) - place(b))
    return docs.withColumn(column, F.array_sort(F.concat(F.transform(known, plain), F.transform(random, plain)), order))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; touching secrets share one mark."""
    column = free_name(docs, "secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, s: Column) -> Column:
        gap = s["start"] - state["at"]
        more = F.when((gap > 0) | (state["at"] == 0), F.concat(F.col("text").substr(state["at"] + 1, F.greatest(gap, F.lit(0))), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["done"], more).alias("done"))

    joined = F.aggregate(column, start, cut, lambda s: F.concat(s["done"], F.col("text").substr(s["at"] + 1, F.length("text"))))
    changed = F.when(F.size(column) > 0, joined).otherwise(F.col("text"))
    return find_secrets(docs, column).withColumn("text", changed).drop(column)


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(scanned: DataFrame) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return scanned.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined_spans(known), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )
