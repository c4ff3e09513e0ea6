"""Byte-level token ids of whole texts, and texts from ids, in constant memory.

Encoding is a streaming transducer: words go through a buffer sized by the merge
list's sufficient lookahead and tokens leave it once no later byte can change them.
Decoding feeds token bytes to an incremental UTF-8 decoder, which holds back only an
unfinished character.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm import buffers
from lendwise.llm.bytepair import ByteEncoder, encoder
from lendwise.llm.corpus import read, tokenizer_file

#: Ids decoded at a time.
STEP = 1 << 14


def decode(ids: Iterable[int], token_bytes: list[bytes]) -> str:
    """The text of ``ids``; bytes that form no character give the replacement character."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = list(ids)
    parts = [machine.decode(b"".join(map(token_bytes.__getitem__, ids[i:i + STEP]))) for i in range(0, len(ids), STEP)]
    return "".join(parts) + machine.decode(b"", True)


def encode_and_decode(documents: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``documents`` with the ids of each text and the text that they decode to.

    A null text counts as empty and gives no ids and an empty text.  ``vocabulary`` is
    the path of a byte-level vocabulary file that every executor can read.  Columns
    named ``ids`` or ``decoded`` are replaced.
    """
    kept = documents.drop(ids, decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ByteEncoder, vocabulary)
        for batch in buffers.slices(batches, text):
            found = own.encode(x or "" for x in batch.column(batch.schema.get_field_index(text)).to_pylist())
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
            back = pa.array([decode(x.tolist(), own.merges.bytes) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, back], names=[*batch.schema.names, ids, decoded])

    return kept.mapInArrow(run, schema)


def token_digests(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(documents, vocabulary or tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
