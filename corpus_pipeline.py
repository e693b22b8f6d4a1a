"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's full output, and the table directory.
All stages process full texts of any length and return no rows for empty input. All but the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import recipes
from clicktide.llm.decontamination import drop_contaminated
from clicktide.llm.mixing import Inventory
from clicktide.llm.near_duplicates import drop_near_duplicates
from clicktide.storage import materialize, scratch_folder

# Config key for a new token output folder. If unset, the files are temporary and deleted on exit.
TOKEN_FOLDER_SETTING = "spark.clicktide.tokenFolder"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents with any part flagged toxic.

    Null text is treated as empty, and duplicate rows are either all kept or all dropped.
    """
    return recipes.fit_toxicity_model(docs, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form one cluster, identical rows are deduplicated, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, recipes.load_corpus_table(spark, sf_dir, "benchmark")
    )


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target word count.

    Null is its own source, null text has zero words, and duplicate rows are sampled together.
    """
    word_count = recipes.word_count("text")
    inventory = Inventory.of(
        docs, F.array("source"), word_count, identity=["doc_id", "text"]
    )
    return inventory.mix(
        recipes.source_targets(inventory.source_sizes()), recipes.MAX_EPOCHS
    )


def packed_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read back and return each document copy's location and checksum.

    Null text encodes to just the end token, and null ids sort last. Files are in id order, so
    copies of a document are adjacent and the training data loader must shuffle.
    """
    folder = spark.conf.get(TOKEN_FOLDER_SETTING, None) or scratch_folder(
        spark, "tokens"
    )
    return recipes.export_tokens(docs, folder)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_to_targets),
    ("token_ids", packed_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = recipes.load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
