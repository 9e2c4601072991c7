"""Language identification with character models smoothed after Kneser and Ney.

Trigrams of letters are counted for each language over all training documents.
The counts become one interpolated Kneser-Ney model per language. All counts are
kept, as arrays sorted by trigram code that hold only the languages with that
trigram; probabilities are worked out for the trigrams asked for. A text gets the language under which its cross-entropy per letter is
lowest. It is rejected when even that language explains it much worse than the
language's own training texts, where short texts get more leeway.

Case, digits, signs and white space do not tell languages apart: letters are
lower-cased and whatever lies between them counts as one gap. A text without a
letter, or null, gets ``und`` and score 0. Repeated rows are judged once each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import code_points, map_rows, sums_between, texts_of
from kiln.sources.tables import read_table

UNKNOWN = "und"
#: A trigram code holds three letters of 21 bits.
BITS = 21
GAP = ord(" ")
#: Absolute discount of Kneser-Ney smoothing.
DISCOUNT = 0.75
#: Trigrams whose probabilities are worked out at once while a model is built.
TRIGRAMS_AT_ONCE = 1 << 16
#: Rejection: this many bits above the language's mean, and so many standard errors.
SLACK_BITS, SLACK_ERRORS = 2.0, 8.0


def _letter_table() -> np.ndarray:
    """For each code point its lower case if it is a letter, else the gap."""
    table = np.full(0x110000, GAP, np.uint32)
    for point in range(len(table)):
        sign = chr(point)
        if sign.isalpha():
            lower = sign.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


LETTERS = _letter_table()


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts, each ending in a letter or the gap after one, and their bounds."""
    flat, bounds = code_points([f"  {text} " for text in texts])
    signs = LETTERS[flat].astype(np.uint64)
    fresh = np.ones(len(signs), bool)
    fresh[1:] = (signs[1:] != GAP) | (signs[:-1] != GAP)  # a gap counts once
    fresh[bounds[:-1]] = True
    fresh[np.minimum(bounds[:-1] + 1, len(signs) - 1)] = True
    bounds = np.concatenate(([0], np.cumsum(fresh)))[bounds]
    signs = signs[fresh]
    codes = np.zeros(len(signs), np.uint64)
    codes[2:] = signs[:-2] << np.uint64(2 * BITS) | signs[1:-1] << np.uint64(BITS) | signs[2:]
    real = np.ones(len(signs), bool)
    real[bounds[:-1]] = False
    real[np.minimum(bounds[:-1] + 1, max(len(signs) - 1, 0))] = False
    real &= (codes & np.uint64((1 << 2 * BITS) - 1)) != np.uint64(GAP << BITS | GAP)
    return codes[real].astype(np.int64), np.concatenate(([0], np.cumsum(real)))[bounds]


@dataclass
class SparseTable:
    """A number for each sorted code and each column; only those that are not 0 take room."""

    codes: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def summed(cls, codes: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int) -> SparseTable:
        """The sums of the values with equal code and column."""
        order = np.lexsort((columns, codes))
        codes, columns = codes[order], columns[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(len(codes), 1), bool),
                                               (codes[1:] != codes[:-1]) | (columns[1:] != columns[:-1]))))
        sums = np.add.reduceat(values[order], first) if len(first) else np.zeros(0, np.int64)
        kept, starts = np.unique(codes[first], return_index=True)
        return cls(kept, np.append(starts, len(first)), columns[first].astype(np.int32), sums, width)

    def row_codes(self) -> np.ndarray:
        """The code of each value."""
        return np.repeat(self.codes, np.diff(self.starts))

    def has(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        return np.append(self.codes, -1)[at] == codes

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The numbers of all columns for each of the codes."""
        at = np.searchsorted(self.codes, codes)
        length = np.where(self.has(codes), np.append(np.diff(self.starts), 0)[at], 0)
        row = np.repeat(np.arange(len(codes)), length)
        place = np.arange(len(row)) + np.repeat(self.starts[at] - np.cumsum(length) + length, length)
        found = np.zeros((len(codes), self.width))
        found[row, self.columns[place]] = self.values[place]
        return found


@dataclass
class LanguageModels:
    """One smoothed model per language over shared, sorted codes.

    ``counts[n]`` says how often n + 1 letters count in each language. For n > 0,
    ``totals[n]`` and ``kinds[n]`` sum and number them by all letters but the last.
    """

    languages: list[str]
    counts: list[SparseTable]
    totals: list[SparseTable | None]
    kinds: list[SparseTable | None]
    letters: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def from_counts(cls, names: list[str], language: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """Models of ``names`` from counts; ``language`` holds places in ``names``."""
        width = len(names)
        tables = [SparseTable.summed(codes, language, counts, width)]
        for n in (2, 1):  # shorter n-grams count in how many different contexts they occur
            longer = tables[0]
            tables.insert(0, SparseTable.summed(longer.row_codes() & ((1 << n * BITS) - 1), longer.columns,
                                                np.ones(len(longer.values), np.int64), width))
        totals, kinds = [None], [None]
        for table in tables[1:]:
            history = table.row_codes() >> BITS
            totals.append(SparseTable.summed(history, table.columns, table.values, width))
            kinds.append(SparseTable.summed(history, table.columns, np.ones(len(table.values), np.int64), width))
        letters = np.bincount(tables[0].columns, tables[0].values, width)
        models = cls(names, tables, totals, kinds, letters, np.zeros(width), np.zeros(width))
        size = np.maximum(np.bincount(tables[2].columns, tables[2].values, width), 1)
        mean, square = np.zeros(width), np.zeros(width)
        for first in range(0, len(tables[2].codes), TRIGRAMS_AT_ONCE):
            part = tables[2].codes[first:first + TRIGRAMS_AT_ONCE]
            weight, logs = tables[2].rows(part) / size, np.log2(models.probabilities(part, 2))
            mean -= (weight * logs).sum(0)
            square += (weight * logs ** 2).sum(0)
        models.means, models.deviations = mean, np.sqrt(np.maximum(square - mean ** 2, 0))
        return models

    def probabilities(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Of the last of n + 1 letters after those before it, per language."""
        if n == 0:
            return (self.counts[0].rows(codes) + 0.5) / (self.letters + 0.5 * (len(self.counts[0].codes) + 1))
        shorter = self.probabilities(codes & ((1 << n * BITS) - 1), n - 1)
        total, kinds = self.totals[n].rows(codes >> BITS), self.kinds[n].rows(codes >> BITS)
        seen = np.maximum(self.counts[n].rows(codes) - DISCOUNT, 0)
        return np.where(total > 0, (seen + DISCOUNT * kinds * shorter) / np.maximum(total, 1), shorter)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Per trigram and language; trigrams that no language has fall back to shorter ones."""
        found = np.zeros((len(codes), len(self.languages)))
        open_rows = np.arange(len(codes))
        for n in (2, 1, 0):
            wanted = codes[open_rows] & ((1 << (n + 1) * BITS) - 1)
            hit = self.counts[n].has(wanted) if n else np.ones(len(wanted), bool)
            found[open_rows[hit]] = np.log2(self.probabilities(wanted[hit], n))
            open_rows = open_rows[~hit]
        return found

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and rejection of each text."""
        codes, bounds = trigrams(texts)
        length = np.diff(bounds)
        lettered = sums_between(codes & ((1 << BITS) - 1) != GAP, bounds) > 0
        if not self.languages or not lettered.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        distinct, place = np.unique(codes, return_inverse=True)
        logs = self.log_probabilities(distinct)
        entropy = np.stack([-sums_between(logs[place, k], bounds) / np.maximum(length, 1)
                            for k in range(len(self.languages))], 1)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        odds = np.exp2(-np.minimum((entropy - lowest[:, None]) * np.minimum(length, 50)[:, None], 1000))
        score = np.where(lettered, 1 / odds.sum(1), 0.0)
        limit = self.means[best] + SLACK_BITS + SLACK_ERRORS * self.deviations[best] / np.sqrt(np.maximum(length, 1))
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(best, lettered, strict=True)]
        return names, score, ~lettered | (lowest > limit)


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each trigram occurs in each language, over all rows with a language."""
    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, languages = texts_of(batch), np.array(batch.column("lang").to_pylist(), object)
        names, codes, counts = [], [], []
        for name in sorted(set(languages)):
            found, n = np.unique(trigrams([texts[i] for i in np.flatnonzero(languages == name)])[0], return_counts=True)
            names += [name] * len(found)
            codes.append(found)
            counts.append(n)
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64())
                                             for x in (codes, counts))], names=["lang", "code", "n"])

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    return map_rows(rows, counted, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> LanguageModels:
    """Models of all languages that ``docs`` (lang, text) holds."""
    counts = count_trigrams(docs).toArrow()
    language = counts["lang"].combine_chunks().dictionary_encode()
    if isinstance(language, pa.ChunkedArray):
        language = language.combine_chunks()
    names = language.dictionary.to_pylist()
    place = np.argsort(np.argsort(np.array(names, object)))
    return LanguageModels.from_counts(sorted(names), place[language.indices.to_numpy()].astype(np.int32),
                                      counts["code"].to_numpy(), counts["n"].to_numpy())


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Per document: doc_id, lang_pred, score and rejected."""
    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score, rejected = models.judge(texts_of(batch))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64()),
             pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), "text"), judged,
                    "doc_id bigint, lang_pred string, score double, rejected boolean")


def keep_known(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The documents whose language is not rejected, with their columns as they are."""
    def known(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(~models.judge(texts_of(batch))[2]))

    return map_rows(docs, known, docs.schema)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts that a checksum of its id deals out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt without one of three parts of them."""
    docs = read_table(spark, root, "documents")
    return (identify(docs, train(docs.where(~in_fold(3, 1))))
            .select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "rejected"))
