import zlib

from landfall.llm import jobs, language_id
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_sample_rows,
)

# Synthetic alphabets. Within a language family they differ by a single letter.
ALPHABETS = {
    "da": "aegknrsø",
    "sv": "aegknrsö",
    "es": "acilotuñ",
    "pt": "acilotuã",
    "xx": "дежзиклм",
}


def test_identifies_languages_of_held_out_sample_documents(spark, data_dirs):
    langs = dict(read_sample_rows(data_dirs["sf0.01"], "documents", "doc_id", "lang"))

    predictions = jobs.predict_languages(spark, data_dirs["sf0.01"]).collect()

    correct = [
        row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sorted(row.doc_id for row in predictions) == sorted(langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert sum(correct) >= 0.98 * len(correct)


def test_distinguishes_similar_languages_within_family(spark):
    langs = [*ALPHABETS] * 30 + ["da"] * 1000
    train_rows = [
        (n, generate_text(n, 20, ALPHABETS[lang]), lang) for n, lang in enumerate(langs)
    ]
    test_rows = [
        (n, generate_text(-n - 5000, 12, ALPHABETS[lang]), "misleading")
        for n, lang in enumerate(langs[:50])
    ]
    families = {
        "da": "germanic",
        "sv": "germanic",
        "es": "romance",
        "pt": "romance",
        "xx": "other",
    }

    model = language_id.fit_language_model(
        documents(spark, train_rows), max_examples=100
    )
    predictions_df = language_id.identify_languages(documents(spark, test_rows), model)

    assert sort_rows(predictions_df.drop("score")) == sort_rows(
        (n, families[lang], lang) for n, lang in enumerate(langs[:50])
    )


def test_texts_without_letters_are_undetermined(spark):
    rows = [(doc_id, text, "en") for doc_id, text in EDGE_CASE_ROWS] + [
        (1, "12 😀", "fr"),
        (2, "a", None),
    ]
    docs_df = documents(spark, rows)

    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_language_model(docs_df)
    )

    assert sort_rows(
        predictions_df.select("doc_id", "lang_pred", "score")
    ) == sort_rows(
        (
            (doc_id, "en", 1.0)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text, _ in rows
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = language_id.fit_language_model(documents(spark, []))

    assert language_id.identify_languages(documents(spark, []), model).isEmpty()
    assert sort_rows(
        language_id.identify_languages(documents(spark, [(1, "word")]), model)
    ) == [(1, "und", "und", 0.0)]
