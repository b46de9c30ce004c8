"""Tests for language identification: accuracy and the contribution of each signal."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from rosterlake.llm import queries
from rosterlake.llm.language import (
    extract_declared_language,
    identify_languages,
    train_trigram_model,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import collect_rows

ENGLISH = "the weather was wet and they thought that nothing would change"
GERMAN = "zwischen zwei schönen bäumen liegt ein kleiner grüner hügel zur"
# This word appears once in each training text, so it carries almost no language signal.
AMBIGUOUS = "kiosk"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{ENGLISH} kiosk", "en-GB"), (f"{GERMAN} kiosk", "DE")]
    rows += [("unlabelled", None), (None, "en")]
    return train_trigram_model(spark.createDataFrame(rows, "text string, lang string"))


def test_priors_resolve_ambiguous_text_without_overriding_clear_text(spark, model):
    # The URLs are synthetic.
    crawl_rows = [
        *[(GERMAN, "https://www.berg.co.uk/a", "de")] * 40,
        *[(ENGLISH, "https://english.berg.co.uk/a", "en")] * 20,
        *[(ENGLISH, "http://big.example.com/", "en")] * 60,
        *[(GERMAN, None, "xx")] * 20,
    ]
    expected = {
        (AMBIGUOUS, None, None): "en",
        (AMBIGUOUS, None, "de-AT"): "de",
        (AMBIGUOUS, None, "xx"): "de",
        (AMBIGUOUS, "https://unseen.example.at/", None): "de",
        (AMBIGUOUS, "HTTPS://user@WWW.berg.co.uk:8080/b", None): "de",
        (AMBIGUOUS, "https://new.berg.co.uk/", None): "de",
        (AMBIGUOUS, "https://english.berg.co.uk/b", None): "en",
        (ENGLISH, "https://www.berg.co.uk/c", "de"): "en",
    }
    rows = [(n, *row) for n, row in enumerate([*expected, *crawl_rows])]
    input_df = spark.createDataFrame(rows, "n int, text string, url string, tag string")
    result_df = identify_languages(
        input_df, model, col("url"), col("tag"), wanted=["en"]
    ).orderBy("n")
    predictions = [
        (row.language, row.accepted) for row in result_df.take(len(expected))
    ]
    assert predictions == [
        (language, language == "en") for language in expected.values()
    ]


def test_handles_edge_case_rows(spark, model):
    undetermined = [None, "", "12 + 34 !", "это совсем другой язык и другое письмо"]
    mostly_german = f"{ENGLISH} " * 3000 + f"{GERMAN} " * 9000
    rows = [*enumerate(undetermined), (None, mostly_german), *[(9, ENGLISH)] * 2]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "language", "host", "vote"
    )
    result_df = identify_languages(docs_df, model, lit("::/ no address"), lit("?"))
    result_rows = result_df.orderBy("doc_id").collect()
    assert [row.language for row in result_rows] == [
        "de",
        "und",
        "und",
        "und",
        "und",
        "en",
        "en",
    ]
    assert all(
        row.accepted == (row.language != "und") and row.confidence > 0.9
        for row in result_rows
    )
    assert preserves_conflicting_columns(result_rows)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = train_trigram_model(
        spark.createDataFrame([], "text string, lang string")
    )
    result_df = identify_languages(documents(spark, [(1, "a")]), untrained_model)
    assert collect_rows(result_df) == [(1, "und", 1, False)]


def test_extracts_declared_language_from_html(spark):
    expected_by_html = {
        '<!DOCTYPE html><HTML class="a" LANG=fr-CA>': "fr-CA",
        "<html xml:lang='de'>": "de",
        '<html data-lang="x"><meta content="es" http-equiv="Content-Language">': "es",
        '<html><p lang="it">': None,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [(html,) for html in expected_by_html], "html string"
    )
    assert collect_rows(
        pages_df.select(extract_declared_language(col("html")))
    ) == list(zip(expected_by_html.values()))


def test_held_out_accuracy(spark, medium_dir):
    docs_df = queries.read_corpus(spark, medium_dir)
    model = train_trigram_model(docs_df.filter("doc_id % 3 != 0"))
    result_df = identify_languages(
        docs_df.filter("doc_id % 3 = 0"), model, col("source")
    )
    assert result_df.selectExpr("avg(int(language = lang))").first()[0] >= 0.97


def test_report_covers_every_document_and_page(spark, sample_dir):
    report_df = queries.languages(spark, sample_dir)
    table_names = ("documents", "pages")
    counts_df = report_df.selectExpr("count(doc_id)", "count(page_id)", "count(*)")
    row_counts = [
        queries.read_corpus(spark, sample_dir, name).count() for name in table_names
    ]
    assert collect_rows(counts_df) == [(*row_counts, sum(row_counts))]
