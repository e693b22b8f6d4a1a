"""Count the tokens in each document."""

import pyarrow as pa
from pyspark.sql import DataFrame

from clicktide.llm.texts import TextFunction, map_texts
from clicktide.llm.tokenizing import TokenizerFile

TEXT_BATCH_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    text: str = "text",
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add an ``n_tokens`` column, counted without BOS/EOS tokens, truncation or padding.

    Texts are tokenized in batches of ``batch_bytes`` and split only where tokenization is unaffected.
    Only the counts are returned to Spark. Null or empty text has zero tokens. Returns one row per
    input row, including duplicates, so empty input gives empty output. Does not shuffle.
    """

    def make_counter() -> TextFunction:
        encoder = tokenizer.encoder()
        return lambda texts: pa.array(encoder.lengths(texts))

    return docs.withColumn(
        "n_tokens", map_texts(text, make_counter, "long", batch_bytes)
    )
