"""SentencePiece encoding and decoding of whole documents with a merge-type (BPE) model.

Every prefix of a text has exactly one possible last token, so encoding needs no merge loop: an
Aho-Corasick automaton lists the tokens that end at each position, a pair test picks the single one
that can follow the token before it, and the ids are read backwards from the end. White space never
occurs inside a token, so the table is built per word and remembered for repeated words.

The results equal the sentencepiece library's for models with distinct merge scores, the identity
normaliser, a dummy prefix and byte fallback, which is checked when the model is loaded.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from washlens.llm.storage import in_pieces, leaving_no_memory

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words and pairs of tokens remembered within a task; bounds memory, not results.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 100_000, 200_000
NEVER = 1 << 60


class PieceCodec:
    """Encoder and decoder over the pieces of one serialized SentencePiece model."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if (
            spec.trainer_spec.model_type != 2
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not (norm.add_dummy_prefix and norm.escape_whitespaces and spec.trainer_spec.byte_fallback)
        ):
            raise ValueError("needs a BPE model with byte fallback, a dummy prefix and no text normalisation")
        pieces = SentencePieceProcessor(model_proto=model)
        self.bos, self.eos = pieces.bos_id(), pieces.eos_id()
        n = pieces.get_piece_size()
        self.text = [pieces.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        self.length = [len(p) for p in self.text]
        self.ids = {self.text[i]: i for i in plain}
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Merge order: the best score first. Single characters are there from the start.
        order = {s: k for k, s in enumerate(sorted({pieces.get_score(i) for i in plain}, reverse=True))}
        self.rank = [-1] * n
        for i in plain:
            if len(self.text[i]) > 1:
                self.rank[i] = order[pieces.get_score(i)]
        self.surface = [b""] * n
        for i in plain:
            self.surface[i] = self.text[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.surface[pieces.unk_id()] = " ⁇ ".encode()

        self.left, self.right = [-1] * n, [-1] * n
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            piece = self.text[i]
            if len(piece) > 1:
                if not piece.strip(SPACE):
                    continue  # runs of spaces are merged on their own
                merged, last = self.merge(piece)
                if merged != [i]:
                    continue  # a piece that merging never reaches
                self.left[i], self.right[i] = last
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n").findall
        if any("\n" in self.text[i] or SPACE in self.text[i].lstrip(SPACE) for i in plain):
            raise ValueError("needs a model whose pieces hold no line break, and spaces only in front")
        self.fits: dict[int, bool] = {}
        self.runs: dict[int, list[int]] = {}
        # The words used last. Most words of a corpus occur once, and frequent ones always stay.
        self.word = lru_cache(REMEMBERED_WORDS)(self.packed)

    def merge(self, piece: str) -> tuple[list[int], tuple[int, int]]:
        """Plain merging of a short string: its ids and the two parts of the last merge."""
        parts, last = [self.ids.get(c, -1) for c in piece], (-1, -1)
        while True:
            best, at = NEVER, -1
            for k in range(len(parts) - 1):
                whole = self.joined(parts[k], parts[k + 1])
                if whole >= 0 and self.rank[whole] < best:
                    best, at = self.rank[whole], k
            if at < 0:
                return parts, last
            last = parts[at], parts[at + 1]
            parts[at : at + 2] = [self.joined(*last)]

    def joined(self, a: int, b: int) -> int:
        return self.ids.get(self.text[a] + self.text[b], -1) if a >= 0 and b >= 0 else -1

    def follows(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side.

        Both tokens are taken apart, latest merge first. If the pieces that touch at some moment
        would have merged with each other before either was used up by its own token, they don't.
        """
        a_used = b_used = NEVER
        while True:
            whole = self.joined(a, b)
            if whole >= 0 and self.rank[whole] < a_used and self.rank[whole] <= b_used:
                return False
            if self.rank[a] < 0 and self.rank[b] < 0:
                return True
            if self.rank[a] > self.rank[b]:
                a_used, a = self.rank[a], self.right[a]
            else:
                b_used, b = self.rank[b], self.left[b]

    def word_ids(self, word: str) -> list[int]:
        """Ids of a string with at most one leading space: fill the last-token table, read it back."""
        last, fits = [-1] * len(word), self.fits
        for end, (token, length) in self.automaton.iter(word):
            if last[end] < 0:
                if end >= length and (before := last[end - length]) >= 0:
                    pair = before << 32 | token
                    if (fit := fits.get(pair)) is None:
                        fit = fits[pair] = self.follows(before, token)
                    if not fit:
                        continue
                last[end] = token
        ids, at = [], len(word) - 1
        while at >= 0:
            if last[at] < 0:  # a character outside the vocabulary
                ids += [self.byte_ids[b] for b in reversed(word[at].encode())]
                at -= 1
            else:
                ids.append(last[at])
                at -= self.length[last[at]]
        return ids[::-1]

    def run_ids(self, length: int) -> list[int]:
        """Ids of ``length`` spaces. Their merges all rank last and alike, so the leftmost goes first."""
        if length not in self.runs:
            longest = max(len(p) for p in self.ids if not p.strip(SPACE))
            # Merging proceeds from the left and no piece grows beyond the longest run, so settled
            # pieces at the front never change again.
            parts, rest = [], length
            while rest > 4 * longest:
                parts.append(self.ids[SPACE * longest])
                rest -= longest
            self.runs[length] = parts + self.merge(SPACE * rest)[0]
        return self.runs[length]

    def chunk_ids(self, chunk: str) -> list[int]:
        word = chunk.lstrip(SPACE)
        spaces = len(chunk) - len(word)
        if spaces < 2:
            return self.word_ids(chunk)
        ids = self.word_ids(SPACE + word) if word else []
        if ids and ids[0] != self.ids[SPACE]:
            spaces -= 1
        elif ids:
            ids = ids[1:]
        return self.run_ids(spaces) + ids

    def packed(self, chunk: str) -> bytes:
        return np.array(self.chunk_ids(chunk), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, begin and end included, as little-endian unsigned 32-bit integers."""
        if len(self.fits) > REMEMBERED_PAIRS:
            self.fits.clear()
        chunks = self.chunks(SPACE + text.replace(" ", SPACE)) if text else ()
        inner = [self.word(c) if len(c) < 100 else self.packed(c) for c in chunks]
        return b"".join([np.array([self.bos], "<u4").tobytes(), *inner, np.array([self.eos], "<u4").tobytes()])

    def forget(self) -> None:
        """Empty the memory of words and pairs."""
        self.word.cache_clear()
        self.fits.clear()

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; a byte that belongs to no character becomes U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        raw = b"".join(map(self.surface.__getitem__, ids))
        first = next((self.text[i] for i in ids if self.surface[i]), "")
        return raw[first.startswith(SPACE) :].decode("utf-8", "one-mark-per-byte")


codecs.register_error("one-mark-per-byte", lambda e: ("�" * (e.end - e.start), e.end))


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and Python process."""
    codecs.register_error("one-mark-per-byte", lambda e: ("�" * (e.end - e.start), e.end))
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with each whole text's token ids and what they decode to.

    Adds ``piece_ids`` (binary: the ids, begin and end included, as little-endian unsigned 32-bit
    integers), ``n_tokens`` and ``decoded``. A null text counts as empty: two ids, decoded "".
    Columns of those names are replaced. ``model_path`` is read by the driver; it defaults to the
    32k-piece model in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("struct<piece_ids: binary, decoded: string>")
    @leaving_no_memory
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model.value)
        for texts in in_pieces(batches):
            ids = [own.encode(t) for t in texts]
            yield pd.DataFrame({"piece_ids": ids, "decoded": [own.decode(i) for i in ids]})
        own.forget()

    # The generator keeps later expressions from evaluating the function once per use.
    kept = [docs[c] for c in docs.columns if c.lower() not in ("piece_ids", "n_tokens", "decoded")]
    out = docs.select(*kept, F.inline(F.array(coded(docs[text]))))
    return out.withColumn("n_tokens", (F.length("piece_ids") / 4).cast("long"))


def token_digests(coded: DataFrame) -> DataFrame:
    """Per document: the number of tokens, and SHA-256 digests of the packed ids and the decoded text."""
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
