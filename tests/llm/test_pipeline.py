"""Tests for the corpus pipeline and its individual stages."""

import random

import pytest

import corpus_pipeline
from freshet.llm.jobs import PACKING_VOCABULARY, fit_quality_model
from freshet.llm.mixing import schedule_sources, tempered_mixture
from freshet.llm.quality import MIN_QUALITY_SCORE, score_quality
from tests.llm.corpus import EDGE_CASE_ROWS, reference_simhash, random_text
from tests.llm.test_packing import reference_boundaries
from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus with quality labels and return its directory.

    IDs 0-199 are clean, 200-249 are low quality, and 250-279 are near-duplicates of 0-29.
    """
    rng = random.Random(12)
    path = tmp_path_factory.mktemp("corpus")
    clean_texts = [random_text(rng, 150) for _ in range(200)]
    # Synthetic low-quality data: texts corrupted with symbols.
    noisy_texts = [random_text(rng, 150).replace(" ", "$$$ ") for _ in range(50)]
    texts = (
        clean_texts
        + noisy_texts
        + [text.replace(". ", ".\n") for text in clean_texts[:30]]
    )
    rows = [
        (n, t, "en", "web" if n % 4 else "books", len(t)) for n, t in enumerate(texts)
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n < 200)) for n in range(0, 250, 2)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder, output):
    pieces_df = corpus_pipeline.run(spark, folder, output)
    filtered_df, deduped_df, mixed_df = (
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == mixed_df.dtypes
        == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), zip([*range(200), *range(250, 280)])
    )
    assert_rows_equal(deduped_df.select("doc_id"), zip(range(200)))
    sizes = dict(mixed_df.groupBy("source").count().collect())
    # The web source's tempered share of 200 documents is 136.7, rounded up to 35 blocks of four.
    assert sizes == {"books": 50, "web": 140}
    schedule_df = schedule_sources(deduped_df, tempered_mixture(deduped_df)).filter(
        "in_mix"
    )
    ordered_rows = (
        schedule_df.join(deduped_df, "doc_id")
        .orderBy("position")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        pieces_df.drop("ids_crc32"),
        reference_boundaries(ordered_rows, PACKING_VOCABULARY, 4096),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=lambda value: f"{value!s:.10}"
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, folder, name, stage, rows
):
    extra_schema = ", ".join(
        f"`{column}` int" for column in ("score", "row", "ids", "slot", "a.b")
    )
    docs_df = make_df(spark, f"{DOCUMENTS_SCHEMA}, {extra_schema}", rows)
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
        return
    assert result_df.dtypes == docs_df.dtypes
    if name == "quality":
        indexed_df = make_df(
            spark, "doc_id bigint, text string", enumerate(text for _, text in rows)
        )
        scores = score_quality(indexed_df, fit_quality_model(spark, folder)).collect()
        rows = [
            rows[scored.doc_id]
            for scored in scores
            if scored.score >= MIN_QUALITY_SCORE
        ]
    elif name == "near_dedup":
        rows_by_id_desc = sorted(
            rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
        )
        rows = {
            reference_simhash(text): (doc_id, text) for doc_id, text in rows_by_id_desc
        }.values()
    assert_rows_equal(result_df, [(*row, *[None] * 8) for row in rows])
