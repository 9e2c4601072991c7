"""Encoding texts with a byte-pair vocabulary, and decoding them again.

The adjacent pairs of a word lie in the leaves of a segment tree, each with its
merge rank. The root holds the lowest rank of the word, at its leftmost place.
That pair merges, the leaves beside it are updated on their way to the root, and
so on until the root holds no pair. A word of n letters thus takes n log n steps,
also where a text has no spaces at all.

Normalisation and word splitting follow the tokenizer file. Special strings in a
text get their own ids. A null text counts as empty: no ids, and the empty text
when decoded. Repeated rows are encoded once each.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows, texts_of
from kiln.llm.tokenizers import CACHED_WORDS, PLAIN_SIGNS, load_tokenizer
from kiln.sources.tables import read_table

#: Longer words are encoded anew each time, so that the cache's memory is bounded.
CACHED_LENGTH = 64
NEVER = 1 << 62


class PairCoder:
    """Encodes and decodes with the merges and the vocabulary of one tokenizer."""

    def __init__(self, tokenizer):
        import json
        model = json.loads(tokenizer.to_str())["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.width = len(self.ids)
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[self.ids[left] * self.width + self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special = {content: np.array([i], "<u4").tobytes() for content, i in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.special_strings = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None
        self.tokens = {i: token for token, i in (self.ids | special).items()}
        self.known: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols of one word after all merges."""
        count, width, ranks = len(symbols), self.width, self.ranks
        if count < 2:
            return symbols
        leaves = 1 << (count - 2).bit_length()
        tree = [NEVER] * (2 * leaves)
        for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
            rank = ranks.get(pair[0] * width + pair[1])
            if rank is not None:
                tree[leaves + at] = rank * count + at
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        before, after = list(range(-1, count)), list(range(1, count + 1))
        while (lowest := tree[1]) < NEVER:
            rank, at = divmod(lowest, count)
            gone, left = after[at], before[at]
            beyond = after[at] = after[gone]
            before[beyond] = at
            symbol = symbols[at] = self.merged[rank]
            symbols[gone] = -1
            # The merged pair, the one after it and the one before it change.
            rank = ranks.get(symbol * width + symbols[beyond]) if beyond < count else None
            changed = [(at, NEVER if rank is None else rank * count + at)]
            if beyond < count:
                changed.append((gone, NEVER))
            if left >= 0:
                rank = ranks.get(symbols[left] * width + symbol)
                changed.append((left, NEVER if rank is None else rank * count + left))
            for place, value in changed:
                node = leaves + place
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [symbol for symbol in symbols if symbol >= 0]

    def _encode_part(self, part: str) -> bytes:
        """The ids of a run of letters or signs, written in the vocabulary's letters for bytes."""
        ids = self.known_parts.get(part)
        if ids is None:
            ids = array("I", self.merge([*map(self.ids.__getitem__, part[:-1]), self.ids[part[-1] + self.suffix]])).tobytes()
            if len(part) <= CACHED_LENGTH:
                self.known_parts[part] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        """The ids of a stretch of text that has no space at which it could be cut."""
        if word.isascii():
            lowered = word.lower()
            stem = lowered.rstrip(PLAIN_SIGNS)
            if stem.isalpha():
                return self._encode_part(stem) + (self._encode_part(lowered[len(stem):]) if stem != lowered else b"")
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))
        return b"".join([self._encode_part(part) for part, _ in parts])

    def _encode_plain(self, text: str) -> bytes:
        known, found = self.known, []
        for word in text.replace("\n", " ").split(" "):
            ids = known.get(word)
            if ids is None:
                ids = self._encode_word(word) if word else b""
                if len(word) <= CACHED_LENGTH:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.known_parts = {}, {}
        if self.special_strings is None or not self.special_strings.search(text):
            return self._encode_plain(text)
        return b"".join(self.special.get(part) or self._encode_plain(part) for part in self.special_strings.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def pair_coder(name: str, folder: str | None = None) -> PairCoder:
    return PairCoder(load_tokenizer(name, folder))


def encode(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Per document: doc_id and ``ids``, its text's ids as little-endian unsigned 32-bit integers.

    The tokenizer must lower-case, drop white space and mark the end of words, as
    word_bpe_49k.json does.
    """
    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(map(pair_coder(tokenizer, folder).encode, texts_of(batch)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), "text"), encoded, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """The rows of ``encode`` with the text that their ids stand for. Null ids count as none."""
    def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [pair_coder(tokenizer, folder).decode(ids or b"") for ids in batch.column("ids").to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return map_rows(encoded.select("doc_id", "ids"), decoded, "doc_id bigint, ids binary, text string")


def recoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of the text they decode to."""
    return decode(encode(read_table(spark, root, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
