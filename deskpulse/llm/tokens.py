"""Token ids of texts, by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable

import pandas as pd
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """The vocabulary's ids for ordinary text.

    The look-ahead in the pattern matters only for two or more white-space characters in a
    row.  Other texts, nearly all, are split without it, which takes a third less time.
    """

    def __init__(self, folder: str):
        import tiktoken
        with open(os.path.join(folder, VOCABULARY), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._full, self._plain = (
            tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (PATTERN, PATTERN.replace(r"|\s+(?!\S)", "")))
        self._wide_gap = re.compile(r"\s\s").search

    def ids(self, text: str) -> list[int]:
        return self._full(text) if self._wide_gap(text) else self._plain(text)


_LOADED: dict[str, Encoder] = {}


def loaded(folder: str | None) -> Encoder:
    """The vocabulary in `folder` (unset: the one that TOKENIZER_DIR names), read once in each Python process."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if folder not in _LOADED:
        _LOADED[folder] = Encoder(folder)
    return _LOADED[folder]


def token_ids(folder: str | None = None, end: int | None = None) -> Callable:
    """A column function: a text's ids as binary, four little-endian bytes each, then `end` if given.  Null counts as empty."""
    closing = [] if end is None else [end]

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encode = loaded(folder).ids
        packed = (array("I", (encode(t) if t else []) + closing) for t in texts)
        return pd.Series([a.tobytes() for a in packed], dtype=object)

    # So that the optimizer doesn't copy it into a filter and encode every text twice.
    return ids.asNondeterministic()


def token_count(folder: str | None = None) -> Callable:
    """A column function: the number of a text's ids.  Null counts as empty."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = loaded(folder).ids
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count
