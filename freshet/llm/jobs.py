"""Jobs that run the corpus operators on the tables in an input directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.llm import packing, quality
from freshet.llm.collocations import count_phrases, score_collocations, top_collocations
from freshet.llm.fingerprints import fingerprint_documents, to_hex
from freshet.llm.hard_negatives import mine_hard_negatives
from freshet.llm.language_model import score_texts, train_language_model
from freshet.llm.licenses import scan_licenses
from freshet.llm.line_cleaning import clean_lines, filter_clean_documents
from freshet.llm.mixing import schedule_sources, tempered_mixture
from freshet.llm.simhash import group_near_duplicates
from freshet.llm.tables import in_fold, read_corpus_table
from freshet.llm.text_statistics import STATISTICS
from freshet.llm.texts import limit_arrow_batch_size
from freshet.llm.token_counts import count_section_tokens
from freshet.llm.url_filter import PATH, Rule, classify_urls
from freshet.llm.vector_search import build_index, quantise, search_index
from freshet.llm.vocabularies import vocabulary_path
from freshet.operators.sizing import enable_skew_join

__all__ = [
    "apply_quality_rules",
    "classify_quality",
    "clean_documents",
    "count_paragraph_tokens",
    "filter_page_urls",
    "find_collocations",
    "find_hard_negatives",
    "find_licenses",
    "find_near_duplicates",
    "find_nearest_vectors",
    "list_fingerprints",
    "pack_documents",
    "schedule_mix",
    "score_fluency",
]

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Folds held out from training for the quality model and the language model.
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

EMBEDDING_SCALE = 1024
MINING_SCALE = 256
QUERY_ID_STEP = 100

COLLOCATIONS_PER_LANGUAGE = 2000

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_corpus_table(spark, input_dir, "documents", "doc_id", "text")


def filter_page_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to its host's path templates.

    A page whose path ends in the id of a labelled document, ignoring any extension, inherits that
    document's label: it is unwanted if toxic or low quality. Other pages are unlabelled.
    """
    labels_df = (
        read_corpus_table(spark, input_dir, "labels")
        .groupBy("doc_id")
        .agg(expr("max(greatest(quality = 0, toxic = 1)) AS unwanted"))
    )
    doc_id_expr = f"try_cast(regexp_extract({PATH}, '/([0-9]+)([.][a-z]+|/)?$') AS BIGINT) AS doc_id"
    pages_df = read_corpus_table(spark, input_dir, "pages").selectExpr("*", doc_id_expr)
    return classify_urls(
        pages_df.join(enable_skew_join(labels_df), "doc_id", "left"), URL_RULES
    )


def score_fluency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with a bigram model trained on those outside the held-out fold."""
    docs_df = _read_texts(spark, input_dir)
    is_held_out = in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(docs_df.filter(f"NOT {is_held_out}"))
    return score_texts(docs_df, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.shape.tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def find_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licence notices and grants in every document, with their coverage and spans."""
    return scan_licenses(_read_texts(spark, input_dir))


def fit_quality_model(spark: SparkSession, input_dir: str) -> quality.Weights:
    """Train the document quality model on the labels outside the held-out fold."""
    labels_df = read_corpus_table(spark, input_dir, "labels", "doc_id", "quality")
    train_labels_df = labels_df.filter(f"NOT {in_fold(QUALITY_TEST_FOLD)}")
    return quality.train_quality_model(_read_texts(spark, input_dir), train_labels_df)


def classify_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the threshold."""
    scored_df = quality.score_quality(
        _read_texts(spark, input_dir), fit_quality_model(spark, input_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{in_fold(QUALITY_TEST_FOLD)} AS held_out",
        "score",
        f"int(score >= {quality.MIN_QUALITY_SCORE}D) AS predicted",
        "passages",
        "key_passage",
        "key_attention",
    )


def find_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return group_near_duplicates(_read_texts(spark, input_dir))


def find_nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product, using every hundredth id as a query."""
    embeddings = read_corpus_table(
        spark, input_dir, "embeddings", "vec_id", "embedding"
    )
    vectors_df = quantise(embeddings, EMBEDDING_SCALE)
    return search_index(
        build_index(vectors_df), vectors_df.filter(f"vec_id % {QUERY_ID_STEP} = 0")
    )


def list_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an order-independent fingerprint of each document's paragraphs."""
    fingerprints_df = fingerprint_documents(_read_texts(spark, input_dir))
    return fingerprints_df.selectExpr(
        "doc_id", f"{to_hex('fingerprint')} AS fingerprint"
    )


def count_paragraph_tokens(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Break down each document's token count by paragraph."""
    vocab_path = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_section_tokens(_read_texts(spark, input_dir), vocab_path)


def pack_stored_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split stored documents, in file order, into chunks with their token ids and a checksum."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    return packing.cut_into_pieces(
        docs_df, vocab_path, order=packing.FILE_ORDER
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each chunk."""
    return pack_stored_documents(_read_texts(spark, input_dir), tokenizer_dir).drop(
        "ids"
    )


def schedule_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a position in a data mixture that downweights the largest sources."""
    docs_df = read_corpus_table(spark, input_dir, "documents", "doc_id", "source")
    return schedule_sources(docs_df, tempered_mixture(docs_df))


def apply_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean every document line by line, and report what was removed and whether it is kept."""
    summary_cols = ("doc_id", *STATISTICS, "base_failed", "kept")
    return clean_lines(_read_texts(spark, input_dir)).selectExpr(
        *summary_cols,
        f"* EXCEPT ({', '.join(summary_cols)}, cleaned_text)",
        "crc32(cleaned_text) AS cleaned_crc32",
    )


def clean_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with menus, notices and noise removed."""
    limit_arrow_batch_size(spark)
    return filter_clean_documents(read_corpus_table(spark, input_dir, "documents"))


def find_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each language's top 2000 phrases of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the total word count for the language.
    """
    limit_arrow_batch_size(spark)
    phrases_df = count_phrases(
        read_corpus_table(spark, input_dir, "documents", "lang", "text")
    )
    return top_collocations(
        score_collocations(phrases_df), COLLOCATIONS_PER_LANGUAGE
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def mine_embedding_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine hard negative triplets from labelled embeddings, with every hundredth id as an anchor."""
    vectors_df = quantise(embeddings, MINING_SCALE, "label")
    return mine_hard_negatives(
        vectors_df, vectors_df.filter(f"vec_id % {QUERY_ID_STEP} = 0")
    )


def find_hard_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top five positives for every hundredth embedding, and five negatives per positive."""
    return mine_embedding_triplets(read_corpus_table(spark, input_dir, "embeddings"))
