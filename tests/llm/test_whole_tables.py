"""Results over whole tables against the same values computed in plain Python, and accuracy on labels never seen."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidlake.llm import queries
from vidlake.llm.packing import tokenizer_file
from vidlake.llm.toxicity import fit_toxicity, score_toxicity


def texts_of(spark, folder: str) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_shards_describe_every_document(spark, data_root, name):
    folder = os.path.join(data_root, name)
    found = queries.document_shards(spark, folder).toPandas()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted(zip(found.doc_id, found["size"], found.text_crc32)) == sorted((i, size(t), zlib.crc32((t or "").encode())) for i, t in texts_of(spark, folder))
    assert found.shard.between(0, 15).all() and ((found.grown_shard == found.shard) | (found.grown_shard == 16)).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found.groupby("doc_id").shard.nunique().max() == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_packed_pieces_hold_every_id(spark, data_root, name):
    folder = os.path.join(data_root, name)
    found = queries.packed_documents(spark, folder).toPandas()
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    ids = {}
    for doc, text in texts_of(spark, folder):
        ids.setdefault(doc, []).append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"))
    assert found.length.sum() == sum(len(x) for copies in ids.values() for x in copies)
    for piece in found.itertuples():
        assert any(piece.doc_tokens == len(x) and zlib.crc32(x[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32 for x in ids[piece.doc_id])
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 4096


def test_quality_of_documents_whose_labels_were_never_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = queries.document_quality(spark, folder).join(queries.table(spark, folder, "labels").select("doc_id", "quality"), "doc_id").toPandas()
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.doc_id]).all()
    assert found.score.between(0, 1).all() and (found.predicted == (found.score >= 0.7)).all()
    held = found[found.held_out & found.quality.isin([0, 1])]
    assert len(held) > 50 and (held.predicted == held.quality).mean() > 0.9


def test_toxicity_of_documents_whose_labels_were_never_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where("doc_id % 2 = 0"))
    held = score_toxicity(docs, model).join(labels.where("doc_id % 2 = 1").select("doc_id", F.col("toxic").alias("label")), "doc_id").select("label", "toxicity.toxic").toPandas()
    assert (held.toxic[held.label == 1] >= 0.3).mean() > 0.85 and (held.toxic[held.label == 0] >= 0.3).mean() < 0.01
