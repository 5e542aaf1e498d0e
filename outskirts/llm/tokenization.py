"""SentencePiece encoding with seeded BPE dropout, and decoding. Neither requires a shuffle."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from outskirts.llm import batches, columns
from outskirts.llm.piece_merging import Vocabulary
from outskirts.runtime import share

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """A SentencePiece BPE model with byte fallback, loaded on the driver and broadcast once.

    ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. Text is not
    normalized and special tokens are treated as plain text, so encoding and decoding round-trip exactly.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self.vocabulary = share(
            spark, Vocabulary(SentencePieceProcessor(model_proto=path.read_bytes()))
        )

    def encode(
        self,
        documents: DataFrame,
        dropout: float = 0.1,
        seed: int = 1,
        key: str | Column = "doc_id",
    ) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text).

        Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the
        row's ``key``, the position and the piece. Task retries therefore produce the same ids, as do rows
        with the same key and text. Change the seed to get a different segmentation for each epoch. Null
        or empty text has no tokens.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")
        vocabulary = self.vocabulary

        def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts, keys.to_numpy(), dropout)
            lossless = pc.equal(vocabulary.value.decode(ids), texts)
            return batches.to_struct_array(
                token_ids=ids,
                n_tokens=ids.value_lengths().cast(pa.int64()),
                lossless=lossless,
            )

        encode_udf = batches.text_udf(
            encode_batch, "token_ids array<int>, n_tokens long, lossless boolean"
        )
        return columns.with_struct_fields(
            documents, encode_udf(columns.text_or_empty(), F.xxhash64(F.lit(seed), key))
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded_text`` column.

        A null list decodes to an empty string, and null, control and unknown ids are skipped. Invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        vocabulary = self.vocabulary
        decode_udf = F.arrow_udf(lambda ids: vocabulary.value.decode(ids), "string")
        return encoded.withColumn("decoded_text", decode_udf("token_ids"))
