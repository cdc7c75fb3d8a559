"""End-to-end pipelines that run the corpus operators on a directory of tables.

``documents``  ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``     ``doc_id`` and ``quality`` (0 or 1) for a subset of documents
``benchmark``  ``item_id`` and ``text`` of the test items that must be excluded from training
``pages``      ``page_id``, ``url`` and ``html`` of crawled pages
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from orderflow.llm import language, quality_classifier, quality_rules
from orderflow.llm.archive import read_archive, write_archive
from orderflow.llm.boilerplate import remove_boilerplate
from orderflow.llm.decontamination import find_contamination
from orderflow.llm.licenses import scan_licenses
from orderflow.llm.packing import tokenize_and_chunk, pack_chunks
from orderflow.llm.simhash import cluster_near_duplicates
from orderflow.llm.substring_dedup import remove_repeated_substrings
from orderflow.llm.tokenization import read_tokenizer
from orderflow.llm.warc import describe_records, build_warc_records
from orderflow.sources.scratch import materialize, create_scratch_folder
from orderflow.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their byte ranges."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and report the number removed from each document."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, summarizing the matched items and spans."""
    report_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document. A third of the documents are held out from training."""
    stats_df = quality_classifier.with_statistics(
        read_table(spark, data_dir, "documents")
    )
    docs = materialize(
        stats_df.select("doc_id", _in_fold(1, of=3).alias("held_out"), "statistics")
    )
    labels_df = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    model = quality_classifier.fit_quality_model(
        docs.filter("NOT held_out").join(labels_df, "doc_id")
    )
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences and return one row per chunk, with a checksum replacing its token ids."""
    chunks_df = tokenize_and_chunk(docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID)
    return pack_chunks(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and summarize them."""
    path = create_scratch_folder(spark, "archive").uri
    write_archive(build_warc_records(read_table(spark, data_dir, "pages")), path)
    return describe_records(read_archive(spark, path))


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = language.fit_language_profiles(docs.filter("NOT held_out"))
    return language.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents to keep, weighting the quality rules by their estimated accuracies."""
    text_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics_df = materialize(quality_rules.with_text_metrics(text_df).drop("text"))
    labeled_df = quality_rules.with_quality_labels(
        metrics_df, quality_rules.fit_label_model(metrics_df)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return labeled_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "quality_probability",
        "objections"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so other tools can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
