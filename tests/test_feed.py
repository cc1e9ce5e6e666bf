"""The typed feed reader against a brute-force reading of each line with Python's json module.

The feed lines are made up for the tests.
"""

import json

from washlens.sources import feed as FD

GOOD = {
    "event_id": "00000000000000aa",
    "transaction_hash": "0x" + "ab" * 32,
    "block_number": 12000000,
    "nft_address": "0x" + "11" * 20,
    "token_id": "42",
    "from_address": "0x" + "22" * 20,
    "to_address": "0x" + "33" * 20,
    "transaction_value": 1500000000000000000,
    "timestamp": 1620000000,
}


def _line(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


class Written(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number

    def __str__(self):
        return self.text


LINES = [
    _line(),
    "  " + _line(event_id="00000000000000ab") + "\t",
    _line(log_index=5),
    _line(token_id=None),
    _line(from_address=...),
    _line(transaction_value=None),
    _line(transaction_value=10**31),
    _line(transaction_value=10**32),
    _line(transaction_value=2**64),
    _line(transaction_value=-7),
    _line(transaction_value=1.5),
    _line(transaction_value="100"),
    _line(transaction_value=100.0),
    _line(event_id='a "quoted" 1.50 \\ -7'),
    _line(block_number=2**63),
    _line(block_number=2**63 - 1),
    _line(timestamp="2021-05-01 10:00:00"),
    _line(timestamp=1.0),
    _line(token_id=[1]),
    _line(token_id={"a": 1}),
    _line(to_address=True),
    _line(event_id=123),
    _line()[:40],
    "",
    "   ",
    "[1, 2]",
    '"just a string"',
    "{}",
    _line() + " " + _line(),
    _line() + ", " + _line(),
    _line() + "}",
    _line() + " x",
]
LINES.insert(4, '{"event_id": "0000000000000bee", "token_id": ' + "9" * 78 + ', "block_number": 1}')

LINES += [_line(token_id=0).replace('"token_id": 0', f'"token_id": {n}') for n in ("1.50", "1e78", "-0.0", "01", "[1.50, 2]")]


def expected(line):
    """(status, typed values) by reading the line with Python's arbitrary-precision json."""
    t = line.strip()
    if t == "":
        return "empty", None
    try:
        obj = json.loads(t, parse_float=Written)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    out = {}
    for f in GOOD:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in ("block_number", "timestamp"):
            if not (isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63):
                return "type", None
            out[f] = v
        elif f == "transaction_value":
            if not (isinstance(v, int) and not isinstance(v, bool) and len(str(abs(v))) <= 32):
                return "type", None
            out[f] = v
        else:
            if isinstance(v, (dict, list, bool)):
                return "type", None
            out[f] = v if isinstance(v, str) else str(v)
    return "good", out


def _lines_df(spark):
    rows = [("transfers/dt=2021-05-01/part-0.jsonl" if i % 2 else "transfers/dt=2021-05-02/part-0.jsonl", i + 1, ln)
            for i, ln in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), rows


def test_classification_matches_brute_force(spark):
    df, rows = _lines_df(spark)
    got = {(r.file_name, r.line_no): r.status for r in FD.classify_lines(df).collect()}
    want = {(f, n): expected(ln)[0] for f, n, ln in rows}
    assert got == want


def test_typed_values_keep_every_digit(spark):
    df, rows = _lines_df(spark)
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in FD.ingest_lines(df).collect()}
    for f, n, ln in rows:
        status, values = expected(ln)
        if status != "good":
            assert (f, n) not in got
            continue
        row = got[(f, n)]
        for k, v in values.items():
            have = row[k]
            if k == "transaction_value" and v is not None:
                assert int(have) == v
            else:
                assert have == v, (k, ln)


def test_quarantine_and_summary(spark):
    df, rows = _lines_df(spark)
    q = {(r.file_name, r.line_no): (r.line, r.reason) for r in FD.quarantine_lines(df).collect()}
    want = {(f, n): (ln, expected(ln)[0]) for f, n, ln in rows if expected(ln)[0] in ("malformed", "type")}
    assert q == want
    summary = {r.file_name: r for r in FD.feed_file_summary(df).collect()}
    for name, r in summary.items():
        mine = [(n, expected(ln)[0]) for f, n, ln in rows if f == name]
        assert r.lines == len(mine) == r.good_lines + r.bad_lines + r.empty_lines
        assert r.good_lines == sum(s == "good" for _, s in mine)
        assert r.empty_lines == sum(s == "empty" for _, s in mine)
        assert r.max_line_no == max(n for n, _ in mine)


def test_inferred_read_flags_bad_lines(spark, workdir):
    df, rows = _lines_df(spark)
    inferred = FD.infer_lines(df, workdir)
    assert "_corrupt_record" in inferred.columns
    good = inferred.where("_corrupt_record IS NULL AND event_id IS NOT NULL").count()
    bad = inferred.where("_corrupt_record IS NOT NULL AND event_id IS NULL").count()
    assert good > 0 and bad > 0
