"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``orderflow.llm.plans``. All stages except the last return only the columns of the ``documents`` table. Every
stage returns an empty result for empty input and processes texts of any length without truncation.

Executors retain memory between stages, so stages that run Python code use small Arrow batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from orderflow.llm.blocks import configure_arrow_batch_size
from orderflow.llm.boilerplate import remove_boilerplate
from orderflow.llm.decontamination import decontaminate
from orderflow.llm.language import filter_by_language, fit_language_profiles
from orderflow.llm.packing import tokenize_and_chunk, pack_chunks
from orderflow.llm.plans import EOS_TOKEN_ID, TOKENIZER_FILE
from orderflow.llm.simhash import drop_near_duplicates
from orderflow.llm.tokenization import read_tokenizer
from orderflow.sources.scratch import materialize, release
from orderflow.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the languages in ``lang``.

    Rows without a ``lang`` label are filtered the same way. If no row is labeled, no language profiles can be
    fitted and all rows are kept.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(
        docs.select(*DOCUMENT_COLUMNS), fit_language_profiles(docs)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document that contains them.

    Documents left blank by the removal are dropped, and ``n_chars`` is recomputed for modified documents.
    Null sources count as a single source.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    retained_docs = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return retained_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest ``doc_id`` per group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Documents with null text are kept.
    """
    configure_arrow_batch_size(spark)
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack all tokens into 4096-token sequences. Null text is treated as empty.

    Returns one row per chunk with its token ``ids`` and position, as expected by ``assemble_sequences``.
    """
    configure_arrow_batch_size(spark)
    return pack_chunks(
        tokenize_and_chunk(docs, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID)
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs
