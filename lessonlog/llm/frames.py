"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII white space between words, as a character class of Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"

#: Text handled at once inside a task, in bytes. A longer text is one slice of its own.
SLICE_BYTES = 4 << 20


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the columns ``doc_id`` and ``text``, with a null text as an empty one."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of ``column``, so memory stays bounded."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        begin, held = 0, 0
        for row, length in enumerate(lengths.tolist()):
            if held and held + length > most:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += length
        if batch.num_rows > begin:
            yield batch.slice(begin)
