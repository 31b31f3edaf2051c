"""Count tokens with a model's own tokenizer, for packing and mixing."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from meterlake.sources import files

MAX_VOCABULARY_BYTES = 64 * 2**20


def tokenizer_length(
    spark: SparkSession, tokenizer_path: str, text: Column | str = "text"
) -> Column:
    """Count a text's tokens using the ``tokenizers`` JSON file at ``tokenizer_path``.

    Texts are never truncated, and null has zero tokens. No special tokens are added, and special
    token strings that appear in the text are encoded as ordinary text.
    """
    file_system, hadoop_path = files.resolve_hadoop_path(spark, tokenizer_path)
    if file_system.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to be a vocabulary.")
    tokenizer_json = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_path)
    )

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        for texts in batches:
            encoded = (
                tokenizer.encode(t.as_py() or "", add_special_tokens=False)
                for t in texts
            )
            yield pa.array(map(len, encoded), pa.int64())

    return count_tokens(text)
