import random

from firmlake.llm import queries
from firmlake.llm.url_filter import UrlModel, fit_url_model, classify_urls
from tests.llm.corpus import make_df, random_text, with_colliding_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_urls(seed: int, count: int):
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.3
        topic = rng.choice(
            ["casino", "pills", "jackpot"] if blocked else ["news", "wiki", "docs"]
        )
        name, page = random_text(rng.random(), 2).split()
        url_variants = (
            f"{topic}-{name}.example/{page}",
            f"{name}.example/{topic}/{page}",
        )
        yield f"https://{rng.choice(url_variants)}", blocked


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/fr/\n://b/", "net", "/fr/\n://b/", "net/fr/", "block"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "block"),
        *(
            (url, "", "", None, "block")
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    pages_df = with_colliding_columns(
        make_df(spark, enumerate(url for url, *_ in cases), "n int, url string")
    )
    classified_df = classify_urls(
        pages_df, UrlModel(None, constant=1.0), queries.URL_RULES
    ).orderBy("n")
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == cases
    )


def test_ngram_model_classifies_held_out_urls(spark):
    training = [
        *generate_urls(1, 300),
        (None, False),
        ("http://unlabelled.example/", None),
    ]
    model = fit_url_model(
        with_colliding_columns(make_df(spark, training * 2, LABELLED_SCHEMA))
    )
    held_out = [
        *generate_urls(2, 300),
        (None, False),
        (f"x://a.example/{'news/' * 50_000}", False),
    ]
    predictions = classify_urls(
        with_colliding_columns(make_df(spark, held_out, LABELLED_SCHEMA)), model
    ).collect()
    assert len(predictions) == len(held_out) and {
        row.features for row in predictions
    } == {"mine"}
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        / len(predictions)
        >= 0.97
    )


def test_single_class_or_empty_training_set_yields_constant_model(spark):
    assert fit_url_model(
        make_df(spark, [("http://a/", True)], LABELLED_SCHEMA)
    ) == UrlModel(None, 1.0)
    assert fit_url_model(make_df(spark, [], LABELLED_SCHEMA)) == UrlModel(None, 0.0)


def test_model_agrees_with_rules_on_sample(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    matched_rows = [row for row in rows if row.rule]
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    ]
    assert len(rows) == queries.table(spark, sample_dir, "pages").count()
    assert sum(agreements) / len(agreements) >= 0.95
