"""Production settings shared by the corpus reports and the corpus pipeline."""

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.packed_tokens import read_tokens, write_tokens
from clicktide.llm.quotas import Source, allocate_budget
from clicktide.llm.texts import limit_arrow_batch_size
from clicktide.llm.tokenizing import TokenizerFile
from clicktide.llm.toxicity import ToxicityModel, train_toxicity

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2


def load_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a Parquet table and limit the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def source_targets(sizes: Mapping[Source, int]) -> dict[Source, float]:
    """Allocate 1.5 times the corpus size across sources, assigning weights round-robin."""
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    limits = {source: MAX_EPOCHS * size for source, size in sizes.items()}
    return allocate_budget(MIX_SIZE_RATIO * sum(sizes.values()), weights, limits)


def is_held_out(doc_id: str) -> Column:
    """Flag a deterministic 20% of documents whose labels are held out for model evaluation."""
    return (F.crc32(F.col(doc_id).cast("string")) % 5).eqNullSafe(0)


def fit_toxicity_model(docs: DataFrame, tables: str) -> ToxicityModel:
    labels = load_corpus_table(docs.sparkSession, tables, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out("doc_id")))


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write packed token ids, then read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    write_tokens(
        docs, output_dir, TokenizerFile.read(spark, TOKENIZER), END_OF_DOCUMENT
    )
    stored_tokens = read_tokens(spark, output_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
