"""Words, word hashes and shingles of texts, as NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null gives no bytes."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py() or b""


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, in text order.

    A text of fewer words, but not none, is one run; its length goes into the
    hash, so it never equals a run of full width.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    short = n < width
    runs = 1 if short else n - width + 1
    total = np.full(runs, n if short else 0, np.uint64)
    for i in range(min(n, width)):
        total = total * _STEP + hashes[i : i + runs]
    return mixed(total)


def map_texts(docs: DataFrame, compute: Callable[[Iterator[bytes]], list[Sequence]], fields: str,
              text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Per input row: ``row`` (the columns named by ``carry``, or all) and the ``fields`` computed from its text.

    ``compute`` runs in the tasks.  It gets the texts of one Arrow batch and
    returns a sequence of values for each field.  As the input columns stay
    inside ``row``, their names cannot clash with those of the fields.
    """
    source = docs.select(F.struct(*(docs.columns if carry is None else carry)).alias("row"), F.col(text).alias("text"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([source.schema["row"], *added.fields])
    kinds = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(utf8_texts(batch.column("text")))
            columns = [pa.array(v, k.type) for v, k in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=schema.names)

    return source.mapInArrow(run, schema)
