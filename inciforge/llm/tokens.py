"""Token ids of texts, with vocabularies loaded once per Python worker."""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa

from .ragged import WordValues, chunks, sums


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _word_ids(path: str) -> WordValues:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def compute(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int64, int(counts.sum())), counts

    return WordValues(compute)


def encode_texts(path: str, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text followed by ``end_id``, and the offsets of the texts in them.

    Both supported vocabularies split texts at white space and before punctuation, so the
    distinct chunks are encoded once and their ids are put together.
    """
    array, text_bounds = chunks(data, bounds, at_stops=True)
    ids, counts = _word_ids(path).lookup(array)
    lengths = sums(counts, text_bounds) + 1
    out = np.full(int(lengths.sum()), end_id, np.uint32)
    keep = np.ones(len(out), bool)
    ends = np.cumsum(lengths)
    keep[ends - 1] = False
    out[keep] = ids
    return out, np.concatenate([[0], ends])
