"""Token totals by source, language and tokenizer that follow inserts, deletions and revisions.

Each batch of changes becomes signed rows: what a changed document counted before is taken back,
what it counts now is added. Totals are sums of those rows, so a batch costs what it changes, not
what the corpus holds. A batch counts from the moment its totals are written. Applying it again,
after success or half-way failure, changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
COUNTS = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"
TOTALS = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``tokens``, the number of tokens in each whole text; null texts have none.

    ``ranks_path`` is read by the driver and defaults to the 50k byte-level vocabulary in the folder
    that TOKENIZER_DIR names.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoding(ranks.value)
        for texts in batches:
            yield pd.Series([len(own.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("tokens", counted("text"))


class TokenTotals:
    """Totals kept in a folder: signed counts per document, and their sums per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.counts, self.sums = spark, f"{folder}/counts", f"{folder}/sums"
        for path, schema in ((self.counts, COUNTS), (self.sums, TOTALS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def committed(self, path: str, schema: str) -> DataFrame:
        """Rows of the first finished attempt of each batch."""
        sums = self.spark.read.schema(TOTALS).parquet(self.sums)
        first = sums.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return self.spark.read.schema(schema).parquet(path).join(first, ["batch", "attempt"])

    def apply(self, batch: str, changes: DataFrame, tokenizer: str, ranks_path: str | None = None) -> bool:
        """Bring the totals up to date with ``changes``; False if the batch had been applied before.

        ``changes`` holds the new state of each changed document (``doc_id, source, lang, text``)
        and may hold ``deleted``. A document counts once, in its latest state and for the tokenizer
        version it was last counted with. Rows that repeat an id in one batch count once, with the
        most tokens; a deletion among them wins. Rows with a null id are left out.
        """
        if not self.committed(self.sums, TOTALS).where(F.col("batch") == batch).isEmpty():
            return False
        gone = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        named = changes.where("doc_id IS NOT NULL").select("doc_id", "source", "lang", gone.alias("gone"), F.when(~gone, F.col("text")).alias("text"))
        state = F.max(F.struct("gone", "tokens", "source", "lang")).alias("s")
        attempt = uuid.uuid4().hex
        path = f"{self.counts}-new/{attempt}"
        # Counted once and stored, since both the changed ids and their new counts are needed.
        count_tokens(named, ranks_path).groupBy("doc_id").agg(state).select("doc_id", "s.*").write.parquet(path)
        new = self.spark.read.parquet(path)
        before = self.committed(self.counts, COUNTS).join(new.select("doc_id"), "doc_id", "left_semi")
        back = before.select("doc_id", *GROUP, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
        now = new.where("NOT gone").select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("docs"), "tokens")
        signed = back.unionByName(now).groupBy("doc_id", *GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        tagged = signed.where("docs != 0 OR tokens != 0").withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        tagged.write.mode("append").parquet(self.counts)
        written = self.spark.read.schema(COUNTS).parquet(self.counts).where(F.col("attempt") == attempt)
        sums = written.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        # A row without counts marks batches that change nothing. One file makes the commit whole.
        marker = self.spark.createDataFrame([(None, None, None, 0, 0)], "source string, lang string, tokenizer string, docs long, tokens long")
        sums.unionByName(marker).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).repartition(1).write.mode("append").parquet(self.sums)
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, docs, tokens`` for every group that holds documents."""
        sums = self.committed(self.sums, TOTALS).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.where("docs > 0")
