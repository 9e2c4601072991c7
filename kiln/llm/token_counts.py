"""Token counts of texts under a byte-pair vocabulary of the sentencepiece kind.

The texts' words are laid out as ragged numpy arrays of symbols. Each round
finds the lowest-ranked pair of neighbours in every word and merges it in all
words at once, until no word has a pair left; the symbols that survive are the
tokens. Long words, such as texts without spaces, are first cut where no merge can
reach across, so that their parts go through the rounds side by side. Counts of
words seen before are remembered by each worker.

A null text counts as empty: no bytes and no tokens.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows, texts_of
from kiln.llm.tokenizers import CACHED_WORDS, tokenizer_path
from kiln.sources.tables import read_table

SPACE = "▁"
SPACED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
NEVER = np.int64(1 << 40)
#: Words with more letters than this are cut into parts; shorter ones need few rounds anyway.
LONG_WORD = 64


class PairMerger:
    """Counts tokens of words by merging pairs in order of rank."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i)
                                                 or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in usable}
        self.longest = max(map(len, self.ids))
        self.size = size
        self.has_bytes = any(map(model.is_byte, range(size)))
        score = np.full(size, -np.inf)
        score[usable] = [model.get_score(i) for i in usable]
        self.rank = np.unique(-score, return_inverse=True)[1].astype(np.int64)
        pairs = {(self.ids[piece[:cut]], self.ids[piece[cut:]]): whole
                 for piece, whole in self.ids.items() for cut in range(1, len(piece))
                 if piece[:cut] in self.ids and piece[cut:] in self.ids}
        self.pairs, self.last = pairs, self.rank[usable].max()
        left, right = np.array(list(pairs), np.int64).T
        into = np.array(list(pairs.values()), np.int64)
        order = np.argsort(left * size + right)
        self.keys, self.into = (left * size + right)[order], into[order]
        # A merged symbol is settled when no pair holding it ranks before it:
        # then all places of one pair in a word can merge in the same round.
        first = np.full(size, NEVER)
        np.minimum.at(first, left, self.rank[into])
        np.minimum.at(first, right, self.rank[into])
        self.settled = first > self.rank
        self.known: dict[str, int] = {}

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol each pair merges into, or -1."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.into[at], -1)

    def parts(self, word: str) -> list[str]:
        """The word cut wherever no piece of the vocabulary that it holds reaches across."""
        found, start, reach = [], 0, 1
        for at in range(len(word)):
            if at == reach:
                found.append(word[start:at])
                start, reach = at, at + 1
            for end in range(min(at + self.longest, len(word)), reach, -1):
                if word[at:end] in self.ids:
                    reach = end
                    break
        return [*found, word[start:]]

    def from_left(self, symbols: list[int]) -> list[int]:
        """Merge a word whose best pair has the last rank of all, which long runs of spaces share.

        Such pairs merge from the left, but for one made on the way that ranks before them.
        """
        merged, waiting = [], symbols[::-1]
        while waiting:
            merged.append(waiting.pop())
            while True:
                before = self.pairs.get(tuple(merged[-2:]))
                after = self.pairs.get((merged[-1], waiting[-1])) if waiting else None
                if after is not None and (before is None or self.rank[after] < self.rank[before]):
                    merged[-1] = after
                    waiting.pop()
                elif before is not None:
                    merged[-2:] = [before]
                else:
                    break
        return merged

    def count(self, words: list[str]) -> np.ndarray:
        """How many symbols of each word survive all merges. Words must not be empty."""
        cut = [self.parts(word) if len(word) > LONG_WORD else [word] for word in words]
        surviving = self.survivors([part for parts in cut for part in parts])
        return np.add.reduceat(surviving, np.cumsum([0, *map(len, cut)])[:-1])

    def survivors(self, words: list[str]) -> np.ndarray:
        """``count`` for words that are merged as they are."""
        letters = "".join(words)
        flat = {c: self.ids.get(c, self.size + (len(c.encode()) if self.has_bytes else 1)) for c in set(letters)}
        symbol = np.fromiter(map(flat.__getitem__, letters), np.int64, len(letters))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        surviving = np.zeros(len(words), np.int64)

        def pairs_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(symbol) - 1)
            joined = (at + 1 < len(symbol)) & (word[at] == word[after])
            return np.where(joined, self._merged(symbol[at], symbol[after]), -1)

        into = pairs_at(np.arange(len(symbol)))
        while len(symbol):
            rank = np.where(into >= 0, self.rank[into], NEVER)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            done = lowest >= self.last
            if done.any():
                ended, late = lowest == NEVER, lowest == self.last
                np.add.at(surviving, word[ended], np.maximum(symbol[ended] - self.size, 1))
                for rest in np.split(np.flatnonzero(late), np.flatnonzero(np.diff(word[late])) + 1) if late.any() else []:
                    surviving[word[rest[0]]] += sum(max(s - self.size, 1) for s in self.from_left(symbol[rest].tolist()))
                symbol, word, into, rank, lowest = (x[~done] for x in (symbol, word, into, rank, lowest))
                if not len(symbol):
                    break
            found = np.flatnonzero(rank == lowest)
            head = np.diff(word[found], prepend=-1) != 0
            found = found[head | self.settled[into[found]]]
            run = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) != 1, found, 0))
            found = found[(found - run) % 2 == 0]  # of overlapping places, every other from the left
            symbol[found] = into[found]
            keep = np.ones(len(symbol), bool)
            keep[found + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[found] = True
            before = found[found > 0] - 1
            before = np.where(keep[before], before, before - 1)
            changed[before[before >= 0]] = True
            symbol, word, into, changed = (x[keep] for x in (symbol, word, into, changed))
            at = np.flatnonzero(changed)
            into[at] = pairs_at(at)
        return surviving

    def count_texts(self, texts: list[str]) -> list[int]:
        """The tokens of each text; words start at white space, which stays with the word after it."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = []
        for text in texts:
            text = SPACE + text.replace(" ", SPACE) if text else ""
            split.append(SPACED_WORD.findall(text) if SPACE * 2 in text
                         else [SPACE + word for word in text.split(SPACE)[1:]])
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, self.count(new).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def pair_merger(name: str, folder: str | None = None) -> PairMerger:
    return PairMerger(tokenizer_path(name, folder))


def count_tokens(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes of its UTF-8 text and n_tokens."""
    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
             pa.array(pair_merger(model, folder).count_texts(texts), pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_rows(rows, counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Token counts of all documents and whether they exceed a context of ``limit`` tokens."""
    return (count_tokens(read_table(spark, root, "documents"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
