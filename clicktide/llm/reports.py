"""Predefined corpus jobs, each applying one operator to a whole table.

Most read their input from the ``tables`` directory. Where all or part of a result can be expressed
in SQL, the equivalent DuckDB query is defined next to the job.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.arrow_rows import iter_named_rows, to_record_batches
from clicktide.llm import recipes
from clicktide.llm.chat_format import format_chats, parse_formatted_chat
from clicktide.llm.decontamination import flag_contaminated
from clicktide.llm.mixing import Inventory
from clicktide.llm.near_duplicates import near_duplicate_classes
from clicktide.llm.neighbours import nearest_neighbours
from clicktide.llm.prefix_trie import build_prefix_trie
from clicktide.llm.recipes import load_corpus_table
from clicktide.llm.repeated_text import UnitConfig, remove_repeated_text
from clicktide.llm.secret_scan import RULES, scan_secrets
from clicktide.llm.token_counts import count_tokens
from clicktide.llm.tokenizing import TokenizerFile
from clicktide.llm.warc import extract_page_id, read_warc, write_warc
from clicktide.storage import materialize, scratch_folder

# The default template renders turns independently, so a short context matches the full history.
CONTEXT_TURNS = 16
PASSAGES = UnitConfig("line", passage_words=50)
NEIGHBOURS = 10
TARGET_RECALL = 0.97
CONTEXT_TOKENS = 1024


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report the words each document contributes to a training mix, with source size and target."""
    docs = load_corpus_table(spark, tables, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", recipes.word_count("text").alias("size"))
    )
    inventory = Inventory.of(
        doc_sizes, F.array("source"), F.col("size"), ["doc_id", "size"]
    )
    source_sizes = inventory.source_sizes()
    targets = recipes.source_targets(source_sizes)
    rows = [(source, size, targets[source]) for source, size in source_sizes.items()]
    sources = spark.createDataFrame(
        rows, "name string, source_size long, target double"
    )
    return (
        inventory.select(targets, recipes.MAX_EPOCHS)
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.size("taken_for"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


WORDS_PER_DOCUMENT_AND_SOURCE_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT *, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
      FROM documents)"""


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = load_corpus_table(spark, tables, "documents")
    scored = recipes.fit_toxicity_model(docs, tables).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = recipes.is_held_out("doc_id").alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    output_dir = scratch_folder(spark, "warc")
    write_warc(load_corpus_table(spark, tables, "pages"), output_dir)
    return read_warc(spark, output_dir, with_payloads=False).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "error",
    )


RESPONSES_AND_REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
      FROM pages)"""


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate lines and passages, returning each document's text and removed spans."""
    deduplicated = remove_repeated_text(
        load_corpus_table(spark, tables, "documents"), PASSAGES
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id", removed_chars.cast("long").alias("removed_chars"), "removed", "text"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding with an id divisible by 100, excluding itself."""
    embeddings = load_corpus_table(spark, tables, "embeddings")
    queries = embeddings.filter("vec_id % 100 = 0")
    neighbours = nearest_neighbours(embeddings, queries, NEIGHBOURS, TARGET_RECALL)
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as packed token ids and return their offsets, token counts and checksums."""
    docs = load_corpus_table(spark, tables, "documents")
    return recipes.export_tokens(docs, scratch_folder(spark, "tokens"))


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents under their minimum id and flag the others as duplicates."""
    clusters = near_duplicate_classes(load_corpus_table(spark, tables, "documents"))
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matching items and their positions."""
    docs, benchmark = (
        load_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), "leaks"
    )


def audit_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's plaintext secret counts and span digest, plus the spans of all secrets."""

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    def count_plaintext_secrets(kind: str) -> Column:
        matches = F.filter("plain", lambda secret: secret.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    return (
        scan_secrets(load_corpus_table(spark, tables, "documents"))
        .withColumn(
            "plain", F.filter("secrets", lambda secret: F.size(secret.encodings) == 0)
        )
        .select(
            "doc_id",
            *(count_plaintext_secrets(rule.kind) for rule in RULES),
            F.sha2(format_spans("plain"), 256).alias("base_sha256"),
            format_spans("secrets").alias("spans"),
        )
    )


PLAIN_SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(text,
           '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
       ) IF len(v) >= 8]) AS n_assign,
       len([v FOR v IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF len(v) >= 16]) AS n_access,
       len([v FOR v IN regexp_extract_all(text, '[0-9a-f]+') IF len(v) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)"""


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    tokenizer = TokenizerFile.read(spark, recipes.TOKENIZER)
    return count_tokens(
        load_corpus_table(spark, tables, "documents"), tokenizer
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def describe_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the conversation ids that terminate there.

    A node is identified by its minimum conversation id and its depth. The root's ``saved_tokens``
    is the total saved by computing each shared turn only once, measured in code points.
    """
    trie = build_prefix_trie(turns, conversations)
    empty_digest = F.lit(sha256().hexdigest())
    return trie.nodes.join(_digest_terminal_ids(trie.ends), "node_id", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        *("saved_tokens", F.coalesce("ends_sha256", empty_digest).alias("ends_sha256")),
    )


def _digest_terminal_ids(ends: DataFrame) -> DataFrame:
    """Hash each node's comma-joined ids. SHA-256 is sequential, so chunks are streamed in order."""
    schema = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})

    def iter_node_digests(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for node_id, node_chunks in groupby(chunks, attrgetter("node_id")):
            digest = sha256(next(node_chunks).listed.encode())
            for chunk in node_chunks:
                digest.update(f",{chunk.listed}".encode())
            yield node_id, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(iter_node_digests(iter_named_rows(batches)), schema)

    return (
        ends.selectExpr(
            "node_id", "conv_ids[0] AS first", "array_join(conv_ids, ',') AS listed"
        )
        .repartition("node_id")
        .sortWithinPartitions("node_id", "first")
        .mapInArrow(digest_partition, "node_id binary, ends_sha256 string")
    )


def audit_formatting(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the parsed turns and loss text.

    Digests that match the input's confirm that no text crossed a turn boundary and that the loss
    mask covers exactly the assistant's text.
    """
    formatted = format_chats(conversations, context_turns=CONTEXT_TURNS)
    parsed = formatted.withColumn(
        "back", parse_formatted_chat("formatted", "loss_mask")
    )
    serialized_turns = F.transform(
        "back.turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("back.loss_text").cast("long").alias("loss_chars"),
        F.sha2("back.loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
