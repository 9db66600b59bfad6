"""The corpus jobs and the pipeline over a small folder of tables, built here."""

import os
import zlib

import pytest

import corpus_pipeline
from storeroom.llm import jobs

# Made-up benchmark item, long enough to count as a leak.
ITEM = "which of the seven painted wooden boats reached the northern harbour before the autumn storm had passed the outer islands"


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(i, 120 + i) for i in range(60)]
    # Made-up junk text, so that the ranking has something to reject.
    junk = [" ".join(f"$$$ {i * j} CLICK!!! >>>" for j in range(30)) for i in range(60)]
    texts = good + junk + [good[3], f"{prose(500, 60)} {ITEM} {prose(501, 60)}", "", None]
    docs = [(i, text, "en", "web" if i % 3 else "books", len(text or "")) for i, text in enumerate(texts)]
    vectors = [(i, [((i * k) % 17 - 8) / 10 for k in range(1, 9)]) for i in range(250)] + [(250, None), (300, [])]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
        "pages": ([(1, "https://www.example.com/en/a?b", "<html><body><nav><a href='/'>Home</a></nav><article><p>" + good[0] + "</p></article></body></html>"),
                   (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(df):
    return {row[0]: row for row in df.collect()}


def test_quality_scores_hold_out_a_quarter_of_the_ids(spark, folder):
    df = jobs.quality_scores(spark, folder)
    assert df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    found = rows_of(df)
    assert len(found) == 124
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
    right = [found[i].predicted == int(i < 60) for i in range(120) if found[i].held_out]
    assert sum(right) >= 0.9 * len(right)


def test_near_duplicates_share_a_component(spark, folder):
    df = jobs.near_duplicates(spark, folder)
    assert df.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    found = rows_of(df)
    assert found[120].component_id == found[3].component_id == 3
    assert found[122].fingerprint == found[123].fingerprint == "0" * 16
    assert all(len(row.fingerprint) == 16 and row.fingerprint == row.fingerprint.lower() for row in found.values())


def test_source_mixture_takes_near_its_targets(spark, folder):
    rows = jobs.source_mixture(spark, folder).collect()
    assert len(rows) == 124
    for source in ("books", "web"):
        part = [row for row in rows if row.source == source]
        assert {row.source_size for row in part} == {sum(row.size for row in part)}
        assert abs(sum(row.taken for row in part) - part[0].target) <= max(row.size for row in part)
    assert all(row.taken <= 2 * row.size for row in rows)


def test_nearest_vectors_rank_ten_others_for_every_hundredth(spark, folder):
    rows = jobs.nearest_vectors(spark, folder).collect()
    assert {row.query_id for row in rows} == {0, 100, 200}
    assert all(sorted(r.rank for r in rows if r.query_id == q) == list(range(1, 11)) for q in (0, 100, 200))
    assert all(row.vec_id != row.query_id for row in rows)


def test_reports_have_one_row_per_document_or_page(spark, folder):
    licenses = jobs.license_report(spark, folder)
    assert {"n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"} <= set(licenses.columns)
    assert licenses.count() == 124
    assert jobs.line_deduplication(spark, folder).count() == 124
    verdicts = rows_of(jobs.url_verdicts(spark, folder))
    assert (verdicts[1].host, verdicts[1].path, verdicts[1].rule, verdicts[1].verdict) == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert (verdicts[2].host, verdicts[2].path, verdicts[2].rule) == ("", "", None)
    assert {k: row.n_chars == len(row.text) for k, row in rows_of(jobs.extracted_pages(spark, folder).select("page_id", "text", "n_chars")).items()} == {1: True, 2: True}


def test_shared_texts_are_reported(spark, folder):
    assert {row.doc_id for row in jobs.benchmark_leaks(spark, folder).collect()} == {121}
    assert {(row.doc_id, row.other_id) for row in jobs.repeated_passages(spark, folder).collect() if row.doc_id in (3, 120)} == {(120, 3)}


def test_filter_orders_and_word_variants(spark, folder):
    assert jobs.filter_orders(spark, folder).count() == 120 * 5
    assert jobs.word_variants(spark, folder).columns[:6] == ["word", "form", "root", "n", "n_near", "form_n"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_clean_documents_once(spark, folder):
    good = set(range(60))
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    # Mixing may leave out good documents. The quality line runs through one bad document, which stays.
    assert len(kept & good) >= 30 and len(kept - good) <= 1 and kept < set(range(120))
    docs = jobs.read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = [row.doc_id for row in docs.select("doc_id").collect()]
    assert good <= set(left) and len(left) == len(set(left)) <= 61
