"""What the operators share: column handling, hashing and stored intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import materialize, stored

# Words are runs of anything but the ASCII space and the five control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """The whole row as one struct column `row` beside the named columns, so that no name can clash."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     *[c.alias(name) for name, c in extra.items()])


def unpacked(df: DataFrame, columns: list[str], **extra: Column) -> DataFrame:
    """The columns of `row` again, then `extra`; an input column named like one of `extra` is replaced by it."""
    new = {name.lower() for name in extra}
    return df.select(*[F.col("row").getField(c).alias(c) for c in columns if c.lower() not in new],
                     *[c.alias(name) for name, c in extra.items()])


def bound(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often the body (or a lambda in it) uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """The number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hex_digits(value: Column) -> Column:
    """A long as 16 hexadecimal digits; their text order is the order of the unsigned values."""
    return F.lpad(F.hex(value), 16, "0")


def lower_case_terms(kept: str) -> bytes:
    """For `term_counts`: terms are runs of the ASCII characters `kept` and of all others beyond ASCII; A to Z become a to z."""
    return bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in kept else 32 for b in range(256))


def text_blocks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows, in blocks whose `text` (binary) has about `most_bytes` at most, but for a longer single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes, append=-1)) + 1
        for start, end in zip([0, *ends], ends):
            yield batch.slice(start, end - start)


def term_counts(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of some UTF-8 texts, then for each term in each text: its number, the text's number, occurrences.

    `table` comes from `lower_case_terms`.  Entries rise by term, then by text.
    """
    texts = pc.fill_null(texts, b"")
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    cleaned = content[ends[0]:ends[-1]].to_pybytes().translate(table) if content else b""
    cleaned = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(cleaned))
    split = pc.ascii_split_whitespace(cleaned)
    found = split.values.dictionary_encode()
    term, text = found.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    # Separators at either end of a text leave an empty string there.
    empty = found.dictionary.index("").as_py()
    entries = (term.astype(np.int64) * len(texts) + text)[term != empty]
    entries, times = np.unique(entries, return_counts=True)
    return found.dictionary, *np.divmod(entries, max(len(texts), 1)), times


__all__ = ["WORD", "bound", "hex_digits", "lower_case_terms", "materialize", "packed", "stored", "term_counts", "text_blocks",
           "unpacked", "word_count"]
