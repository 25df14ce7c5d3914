"""Token counts of documents without their token ids.

The tokenizer splits text at white space and treats what stands between
independently, so a document's count is a sum over its words.  Each different
word of the corpus is tokenized once; the counts are then joined to every
document's word frequencies and added up.

A null or empty text has no tokens.  Rows are counted one by one, so repeated rows
each get their own count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import map_batches
from weekcast.llm.vocabulary import add_rare_words, count_words, frequent_from, frequent_words, rare_in_texts
from weekcast.llm.words import Words, mix, per_text, signed, text_blocks
from weekcast.session import shared_root


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def word_pieces(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """(word, n, pieces) for every different word between white space, stored in the checkpoint folder.

    ``definition`` is the content of a tokenizer's JSON file.  Special strings
    inside words count as the tokenizer has it by default.
    """
    shared_root(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def spelled(words: Words, at: np.ndarray) -> np.ndarray:
        out = np.empty(len(at), object)
        out[:] = [words.word(i) for i in at]
        return out

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shipped.value)
        for batch in batches:
            texts = batch.column("attribute").cast(pa.string())
            hashes = [Words(data, offsets).hashes() for _, data, offsets in text_blocks(texts)]
            pieces = [len(e) for e in tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(hashes))), batch.column("n"), pa.array(pieces, pa.int64())], names=["word", "n", "pieces"])

    counted = count_words(docs, text, spelled, pa.binary(), lower=False, spelled=True)
    return map_batches(counted, tokenize, "word long, n long, pieces long").checkpoint()


def count_tokens(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, n_bytes, n_tokens): one row for each row of ``docs``."""
    table = word_pieces(docs, definition, text)
    least = frequent_from(table)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(table, least, "pieces"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets)
                hashes = words.hashes()
                at, found = known.find(hashes)
                pieces = np.zeros(len(words), np.int64)
                pieces[found] = known.values["pieces"][at[found]]
                text, word, n = rare_in_texts(words, hashes, found)
                rows = batch.column("row").to_numpy()[first:first + words.n_texts]
                none = pa.nulls(len(text), pa.int64())
                yield from pa.Table.from_arrays([
                    pa.chunked_array([rows, rows[text]]),
                    pa.chunked_array([batch.column("id").slice(first, words.n_texts), pa.nulls(len(text), batch.column("id").type)]),
                    pa.chunked_array([np.diff(offsets), none]),
                    pa.chunked_array([per_text(words, pieces), none]),
                    pa.chunked_array([signed(mix(rows.astype(np.uint64))), signed(word)]),
                    pa.chunked_array([np.zeros(words.n_texts, np.int64), n]),
                ], names=["row", "id", "n_bytes", "n_tokens", "word", "n"]).to_batches()

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = map_batches(numbered, count, f"row long, id {kind}, n_bytes long, n_tokens long, word long, n long")
    rare = table.where(F.col("n") < least).select("word", "pieces")
    return add_rare_words(parts, rare, {"n_tokens": F.col("pieces")}, ["id", "n_bytes"]).withColumnRenamed("id", doc_id)
