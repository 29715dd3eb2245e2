"""Documents to token ids and back with a merge-type piece vocabulary."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.llm.textbytes import utf8
from siltwave.llm.tokens import merged_piece_table, piece_merger, spell, table


def encode_documents(documents: DataFrame, model: str, digests: bool = False) -> DataFrame:
    """Token ids of every whole text, ended by the end id, and the text decoded from them.

    Adjacent symbols merge by the score of their joined piece (PieceMerger);
    every newly met chunk is compared with the sentencepiece library, and a
    difference stops the job.  ``model`` is a path each executor can open.

    Returns doc_id, n_tokens, ids and decoded; with ``digests`` the last two
    are instead ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256.  A null text is empty and has the end id only.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, chunks = piece_merger(model), merged_piece_table(model)
        end = merger.library.eos_id()
        numerals = table([b"%d " % i for i in range(merger.size)])
        for batch in batches:
            data, offsets = utf8(batch["text"])
            at = 0
            for ids, places in chunks.texts(data, offsets):
                texts = [np.append(ids[a:b], end) for a, b in zip(places, places[1:])]
                decoded = [merger.decode(t) for t in texts]
                if digests:
                    last = [pa.array([hashlib.sha256(spell(numerals, t)[:-1]).hexdigest() for t in texts]),
                            pa.array([hashlib.sha256(d).hexdigest() for d in decoded])]
                else:
                    last = [pa.array(texts, pa.list_(pa.int32())), pa.array([d.decode() for d in decoded], pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(np.diff(places) + 1), *last],
                    names=["doc_id", "n_tokens", *outputs])
                at += len(texts)

    outputs = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")
    kinds = ("string", "string") if digests else ("array<int>", "string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, f"doc_id long, n_tokens long, {outputs[0]} {kinds[0]}, {outputs[1]} {kinds[1]}")
