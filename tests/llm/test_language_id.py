import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from firmlake.llm import queries
from firmlake.llm.language_id import (
    SEGMENT_BYTES,
    LanguageModel,
    fit_language_model,
    detect_language,
    normalize,
)
from tests.llm.corpus import make_df, with_colliding_columns

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the weather is nice today and the children are playing in the garden with their friends"
GERMAN = "das wetter ist heute schön und die kinder spielen mit ihren freunden draußen im garten"


def normalized(text: str) -> bytes:
    return normalize(pa.array([text]))[1].tobytes()


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in reference:
                length += 1
            count, remaining = count + 1, remaining[length:]
    return count


def predict_languages(spark, model, texts):
    df = make_df(spark, enumerate(texts)).select(
        "doc_id", detect_language(spark, model, col("text"))
    )
    return [prediction for _, prediction in sorted(df.collect())]


def test_normalize_lowercases_and_strips_non_letters():
    assert normalized("ÉTÉ, <b>12</b>\n\nOk") == " été b b ok ".encode()


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", max_size=60), st.lists(st.text("abcé ", max_size=40), max_size=4)
)
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    texts = [*texts, "".join(texts) * 30]
    model = LanguageModel({"x": reference})
    _, phrase_counts = model.parse(pa.array(texts))
    assert phrase_counts[:, 0].tolist() == [
        count_phrases_brute_force(normalized(text), normalized(reference))
        for text in texts
    ]


def test_detects_language_of_held_out_documents(spark, sample_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 100 and sum(is_correct) / len(is_correct) >= 0.95


def test_handles_edge_case_texts_and_labels(spark):
    labelled = [(GERMAN, "de"), (None, "fr"), ("123", "es"), ("abc", None)]
    labelled += [(ENGLISH, "en")] * 500
    model = fit_language_model(
        with_colliding_columns(make_df(spark, labelled, LABELLED_SCHEMA))
    )
    mostly_german = f"{ENGLISH} " * 300 + f"{GERMAN} " * 30_000
    texts = [None, "", "12 + 3 …", "THE CHILDREN!", mostly_german, "東京は晴れです"]
    *non_alphabetic, english, german, unseen_language = predict_languages(
        spark, model, texts
    )
    assert (
        list(model.automata) == ["de", "en"] and non_alphabetic == [("und", 0, 0)] * 3
    )
    assert (english.lang, german.lang) == ("en", "de")
    assert unseen_language.fit < 0.2 < 0.8 < german.fit


def test_model_without_labels_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, [(ENGLISH, None)], LABELLED_SCHEMA))
    assert predict_languages(spark, model, [ENGLISH]) == [("und", 0, 0)]
