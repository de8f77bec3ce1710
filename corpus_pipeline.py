"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input directory. Its result is
materialized as Parquet and read back, so no stage is recomputed.

All stages process full texts of any length and return an empty DataFrame for empty input. All but
the last pass the input columns through unchanged, including nulls and extra columns of any name.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from freshet.llm.jobs import fit_quality_model, pack_stored_documents
from freshet.llm.mixing import mix_sources, tempered_mixture
from freshet.llm.quality import filter_by_quality
from freshet.llm.simhash import drop_near_duplicates
from freshet.llm.tables import read_corpus_table
from freshet.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cap each source at its temperature-scaled quota and interleave the remaining documents.

    A source below its quota is kept in full and does not affect the other quotas. Null is treated
    as a regular source. Duplicate rows and rows with null ids each count toward the quota.
    """
    return mix_sources(docs, tempered_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents, in stored order, into chunks packed into 4096-token sequences.

    Null or empty text yields only the EOS token. Duplicate rows and null ids are all packed.
    """
    return pack_stored_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes to a subdirectory named after it, which must not already exist. The parent is
    ``output_dir``, or a new directory under ``spark.checkpoint.dir`` by default.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "input_dir", help="the folder with the documents and their labels"
    )
    parser.add_argument("output_dir", help="a new folder for the results of the stages")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir)
