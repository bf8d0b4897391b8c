"""Convert raw documents to training token ids: language filtering, two deduplication passes, mixing and tokenization.

Each stage reads the previous stage's output. All stages except the last return the ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from wakemap.llm.documents import remove_spans
from wakemap.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_profiles,
)
from wakemap.llm.mixing import mix_sources
from wakemap.llm.near_duplicates import drop_near_duplicates
from wakemap.llm.repeats import repeated_spans
from wakemap.llm.scratch import Scratch, materialize_result
from wakemap.llm.segmentation import load_vocabulary, sample_segmentations
from wakemap.llm.tables import DOCUMENT_COLUMNS, read_documents

# The predicted language must be more likely than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the input labels, keep confident predictions, and write them to ``lang``.

    Drops null texts, texts without letters and low-confidence predictions. A null ``lang`` is filled in. If no
    document is labeled, no language can be identified and the result is empty. Duplicate rows are preserved.
    """
    predictions_df = identify_languages(
        docs.select(*DOCUMENT_COLUMNS), train_language_profiles(docs)
    )
    confident_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") > MIN_LANGUAGE_SCORE)
    )
    return confident_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 100-byte substring without splitting characters, and recompute ``n_chars``.

    Documents with no remaining text and rows with a null id are dropped. For duplicate ids, the row whose
    text sorts last is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    deduplicated_df = remove_spans(docs, repeated_spans(docs))
    return deduplicated_df.withColumn("n_chars", length("text").cast("long")).filter(
        "n_chars > 0"
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with smoothed source weights, using the input word count as the budget.

    A document sampled twice yields two rows. Null is treated as its own source. Sources with no words are excluded.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct segmentations per row, seeded by ``doc_id``. Rows without text get a single empty one."""
    return sample_segmentations(docs, load_vocabulary()).withColumn(
        "n_tokens", size("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_first_of_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", balance_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    with Scratch() as scratch:
        docs = read_documents(spark, sf_dir)
        for stage_index, (_, stage) in enumerate(STAGES[:-1]):
            previous_df, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_df)
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
