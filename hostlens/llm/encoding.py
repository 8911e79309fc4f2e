"""Token ids of whole texts from a public tokenizer file, each distinct word encoded once by each worker.

The tokenizers read here (``word_bpe_*.json``) lower-case, drop white space and never
join characters across it, so a text's ids are its words' ids in order.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words of Latin letters, perhaps with a full stop or comma: lower-casing them needs no context.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes batches of texts with one tokenizer file, and remembers up to about ``most_known`` words between them."""

    def __init__(self, path: str, most_known: int = 500_000):
        self.most_known = most_known
        self._forget()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _cores(self, cores: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case letter runs, in order, and how many each has."""
        parts = [self.plain.encode(" ".join(cores[i:i + 2000]), add_special_tokens=False).ids
                 for i in range(0, len(cores), 2000)]
        ids = np.fromiter((i for p in parts for i in p), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return ids, np.diff(ends, prepend=0)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given words, in order, and how many each has."""
        if len(self.known) > self.most_known:
            self._forget()
        known, first, second, odd = self.known, [-1] * len(words), [-1] * len(words), []
        before = len(known)
        for i, word in enumerate(words):
            if m := _PLAIN.fullmatch(word):
                core, stop = m.groups()
                first[i] = known.setdefault(core.lower(), len(known))
                if stop:
                    second[i] = known.setdefault(stop, len(known))
            elif word:
                odd.append(i)
        if len(known) > before:
            self._learn(*self._cores(list(islice(known, before, None))))
        new = [words[i] for i in odd if words[i] not in known]
        if new:
            coded = [e.ids for e in self.full.encode_batch(new, add_special_tokens=False)]
            self._learn(np.array([i for ids in coded for i in ids], np.uint32), np.array([len(ids) for ids in coded]))
            known.update(zip(new, range(len(known), len(known) + len(new))))
        for i in odd:
            first[i] = known[words[i]]
        ids, sizes = np.concatenate(self.ids), np.concatenate([*self.sizes, [0]])
        self.ids, self.sizes = [ids], [sizes[:-1]]
        out, lengths = gather_runs(ids, sizes, np.stack([first, second], 1).ravel())
        return out, lengths.reshape(-1, 2).sum(1)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def _learn(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids.append(ids)
        self.sizes.append(sizes)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given texts, in order, and how many each has; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        ids, sizes = self.words(coded.dictionary.to_pylist())
        out, lengths = gather_runs(ids, sizes, coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths)])
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        return out, np.diff(ends[first])


def gather_runs(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` (run i has ``sizes[i]`` of them) in the given order, and their lengths; -1 is the last run."""
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[order]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[order] - (ends - lengths), lengths) + np.arange(total)], lengths


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and file."""
    return WordEncoder(path)
