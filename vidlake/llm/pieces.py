"""SentencePiece ids of whole texts, by a model rebuilt as a fast tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import PieceIds, fingerprint, from_piece_model
from .worker import kept, text_lists


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, parity, restored) for every row; a null text is empty and has no ids.

    ``parity`` says that the ids are those of the SentencePiece library,
    ``restored`` that they decode to the text. Both are checked for each
    distinct word, which for these models is as good as for the whole text.
    """
    name = fingerprint(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("pieces", name), lambda: PieceIds(model))
        for batch in batches:
            for first, texts in text_lists(batch.column(1)):
                words = [encoder.split(t) for t in texts]
                ids = encoder.texts(words)
                ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                flags = [pa.array([not bad or bad.isdisjoint(w) for w in words], pa.bool_()) for bad in (encoder.differing, encoder.changed)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)), *flags], ["id", "ids", "parity", "restored"])

    return docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(run, "id long, ids array<int>, parity boolean, restored boolean").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model: bytes, ids_column: str = "ids", name: str = "text") -> DataFrame:
    """``encoded`` with the text that its ids stand for; null ids give a null text."""

    @F.pandas_udf("string")
    def decode(ids):
        import pandas as pd

        tokenizer = kept(("piece decoder", fingerprint(model)), lambda: from_piece_model(model))
        texts = iter(tokenizer.decode_batch([x.tolist() for x in ids if x is not None], skip_special_tokens=False))
        return pd.Series([None if x is None else next(texts) for x in ids], dtype=object)

    return encoded.withColumn(name, decode(F.col(ids_column)))
