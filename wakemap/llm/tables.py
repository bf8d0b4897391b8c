"""Read the corpus input tables with explicit schemas. Each table is stored in a folder as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DOCUMENT_COLUMNS = [column.split()[0] for column in DOCUMENTS_SCHEMA.split(", ")]
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{folder}/conversations.parquet"
    )


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(f"{folder}/embeddings.parquet")
