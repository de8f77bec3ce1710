"""Corpus table schemas, loading and fold assignment."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
}

FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (by default, all in the schema), cast to their declared types.

    Raises an error if a column is missing.
    """
    schema = CORPUS_TABLES[table_name]
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").selectExpr(
        *(
            f"CAST({column} AS {schema[column]}) AS {column}"
            for column in columns or schema
        )
    )


def in_fold(fold: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to ``fold``. Null ids match no fold."""
    return f"(crc32(CAST(doc_id AS STRING)) % {FOLDS} <=> {fold})"
