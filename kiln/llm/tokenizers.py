"""Loading of public tokenizer files and a word cache for fast encoding.

Tokenizer files are looked up on the machine that encodes: in ``folder`` where
one is given, else in the folder that TOKENIZER_DIR names there.
"""

from __future__ import annotations

import functools
import os

import numpy as np

#: Words kept in memory by one worker before its cache starts afresh.
CACHED_WORDS = 400_000

#: Signs that the split pattern never joins to a preceding run of letters.
#: The apostrophe is absent, since it starts contractions such as 's.
PLAIN_SIGNS = ".,;:!?*$%&#|+=()"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_tokenizer(name: str, folder: str | None = None, plain_specials: bool = False):
    """A tokenizer of the tokenizers library; plain_specials: read special strings as text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path(name, folder))
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    This equals encoding the whole text for tokenizers that lower-case, drop
    white space before they merge, split letters from signs and mark the last
    token of each run with a suffix: no token then spans two words. Ids come as
    little-endian unsigned 32-bit bytes, so a text's ids are one join of bytes.
    """

    def __init__(self, tokenizer, suffix: str = "</w>"):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn_one_by_one(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, dtype="<u4").tobytes())
                          for w, e in zip(words, found, strict=True))

    def _learn_runs(self, runs: list[str]) -> None:
        """Encode runs of letters together and cut the ids at the tokens that end a run."""
        if not runs:
            return
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(runs)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.is_last[ids]) + 1
        if len(ends) != len(runs):
            self._learn_one_by_one(runs)
            return
        data, stops = ids.tobytes(), (ends * 4).tolist()
        self.known.update(zip(runs, map(data.__getitem__, map(slice, [0, *stops], stops)), strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known = self.known
        # Special strings are matched before letters are lowered, so texts that may hold one are encoded whole.
        marked = [at for at, text in enumerate(texts) if "<|" in text]
        whole = self.tokenizer.encode_batch_fast([texts[at] for at in marked], add_special_tokens=False)
        split = [[] if "<|" in text else text.replace("\u03a3", "\u03c3").lower().replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(known)
        runs, parts, stems = set(), set(), {}
        for word in new:
            stem = word.rstrip(PLAIN_SIGNS)
            if not stem.isalpha():
                parts.add(word)
                continue
            runs.add(stem)
            if stem != word:
                stems[word] = stem
                parts.add(word[len(stem):])
        self._learn_runs(list(runs.difference(known)))
        self._learn_one_by_one(list(parts.difference(known)))
        known.update((word, known[stem] + known[word[len(stem):]]) for word, stem in stems.items())
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for at, found in zip(marked, whole, strict=True):
            encoded[at] = np.array(found.ids, "<u4").tobytes()
        return encoded


@functools.lru_cache(maxsize=2)
def word_encoder(name: str, folder: str | None = None) -> WordEncoder:
    return WordEncoder(load_tokenizer(name, folder))
