"""Toxicity, language and secrets: accuracy on rows the models did not see."""

import os

import numpy as np
import pytest

from vacancylens.llm import language, secret_scan, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")]


def test_toxicity_on_held_out_labels(tables, odd_docs, no_docs):
    docs, labels = tables
    model = toxicity.train_toxicity(docs, labels)
    held_out = docs.select("doc_id", "text").join(labels, "doc_id").where(~toxicity.training_rows())
    rows = toxicity.score_toxicity(held_out, model).select("score", "toxic").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    ahead = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / len(toxic) / len(clean)
    assert ahead > 0.88
    assert sum(s >= toxicity.TOXIC for s in toxic) > 0.7 * len(toxic)
    assert sum(s >= toxicity.TOXIC for s in clean) < 0.1 * len(clean)
    scored = toxicity.score_toxicity(odd_docs, model)
    assert sorted(scored.columns) == sorted(odd_docs.columns)
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == odd_docs.count()
    untrained = toxicity.train_toxicity(no_docs, labels)
    assert toxicity.score_toxicity(no_docs, untrained).count() == 0


def test_toxicity_scores_do_not_follow_the_draw(tables):
    docs, labels = tables
    model = toxicity.train_toxicity(docs, labels, per_class=250)  # as many toxic as clean documents
    held_out = docs.select("doc_id", "text").join(labels, "doc_id").where(~toxicity.training_rows())
    rows = toxicity.score_toxicity(held_out, model).select("score", "toxic").collect()
    assert abs(sum(r.score - r.toxic for r in rows)) < 0.05 * len(rows)
    clean = [r.score for r in rows if r.toxic == 0]
    assert sum(s >= toxicity.TOXIC for s in clean) < 0.12 * len(clean)


def test_language_on_held_out_documents(tables, odd_docs, no_docs):
    docs, _ = tables
    prototypes = language.train_languages(docs.where(toxicity.training_rows()), per_language=300)
    found = language.identify_languages(docs.where(~toxicity.training_rows()), prototypes).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.99 * found.count()
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs, prototypes).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0.0) for i in (3, 4, 5))
    assert all(0 <= r.score <= 1 for r in odd.values())
    nothing = language.train_languages(no_docs)
    assert language.identify_languages(odd_docs, nothing).where("lang_pred <> 'und'").count() == 0


def test_secrets_are_told_from_other_long_values(spark, odd_docs, no_docs):
    forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark))
    # Made up for the test; none of these is a real credential.
    key = "9f1c64a9a4cd9723e1f4eafc27395915e6868ffa"
    texts = [
        f'set token = "{key}" and again {key}.',
        f"fixed in commit {key}",
        "see src/main/resources/handler/index",
        "ein Verkehrsinfrastrukturfinanzierung Wort",
        "a" * 200_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.length) for r in secret_scan.scan_secrets(docs, forest).collect())
    assert found == [(0, texts[0].index(key) + 1, 40), (0, texts[0].rindex(key) + 1, 40)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, forest).collect()}
    assert masked == dict(enumerate(texts)) | {0: 'set token = "[secret]" and again [secret].'}
    same = secret_scan.mask_secrets(odd_docs, forest)
    assert same.columns == odd_docs.columns and same.count() == odd_docs.count()
    assert secret_scan.mask_secrets(no_docs, forest).count() == 0


def test_secrets_within_runs_of_characters(spark):
    forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark))
    # Made up for the test; none of these is a real credential.
    key = "9f1c64a9a4cd9723e1f4eafc27395915e6868ffa"
    web = "eyJhbGciOiJIUzI1NiIsInR5cCI6IkpXVCJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dozjgNryP4J3jVmNHl0w5N_XgL0n3I9PlFUP0THsR8U"
    forms = [
        '{"id":7,"token":"%s","n":1}',
        "https://host/?token=%s&n=1",
        "see https://www.example.org/a/b?n=1&api_key=%s now",
        "Authorization: Bearer %s",
        '{"headers":{"Accept":"text/html","Authorization":"Bearer %s"}}',
    ]
    texts = [form % value for form in forms for value in (key, web)]
    left = ['{"commit":"%s"}' % key, "https://host/main/service/handler/index.html", "import report_service_handler_table.model"]
    docs = spark.createDataFrame(list(enumerate(texts + left)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, forest).collect()}
    expected = [form % "[secret]" for form in forms for _ in (key, web)] + left
    assert [masked[i] for i in range(len(expected))] == expected


def test_secrets_of_rows_without_an_id_are_masked(spark):
    forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark))
    # Made up for the test; not a real credential.
    text = 'set token = "9f1c64a9a4cd9723e1f4eafc27395915e6868ffa"'
    docs = spark.createDataFrame([(None, text), (None, "plain"), (None, None), (1, text)], "doc_id long, text string")
    masked = [(r.doc_id, r.text) for r in secret_scan.mask_secrets(docs, forest).collect()]
    clean = 'set token = "[secret]"'
    assert sorted(masked, key=str) == sorted([(None, clean), (None, "plain"), (None, None), (1, clean)], key=str)


def test_secret_formats_that_the_forest_never_saw(spark):
    made = secret_scan.Examples(seed=5)
    groups = [("hexadecimal key", "long word"), ("mixed key", "identifier"), ("chat key", "path"), ("upper-case key", "address")]
    right = {0.0: [], 1.0: []}
    for left_out in groups:
        forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark, left_out=left_out))
        rows = [(i, f"x {a}{b} x", c) for i, (a, b, c) in enumerate(made.rows(300, left_out))]
        docs = spark.createDataFrame(rows, "doc_id long, text string, label double")
        found = {r.doc_id for r in secret_scan.scan_secrets(docs, forest).collect()}
        for i, _, label in rows:
            right[label].append((i in found) == bool(label))
    recall, kept = (sum(right[label]) / len(right[label]) for label in (1.0, 0.0))
    assert recall > 0.8 and kept > 0.95, (recall, kept)


def test_short_passwords_and_clashing_columns(spark):
    forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark))
    # Made up for the test; none of these is a real credential.
    texts = ['password = "Xk9vQ2mL7p" twice Xk9vQ2mL7p', "DB_PASSWORD: r7!Kq2zW9x", "password: required", "the secret: nothing", "pwd=short"]
    docs = spark.createDataFrame([(i, t, "k", [1], 2.0) for i, t in enumerate(texts)], "doc_id int, text string, _key string, found array<int>, row double")
    masked = secret_scan.mask_secrets(docs, forest)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ['password = "[secret]" twice [secret]', "DB_PASSWORD: [secret]", *texts[2:]]


def test_many_short_texts_are_bundled_in_parts():
    bundler = language.Bundler()
    texts = [f"ab{chr(97 + i % 26)} {chr(97 + i % 7)}cd" for i in range(2500)]
    assert (bundler.bundle(texts) == np.concatenate([bundler.bundle([t]) for t in texts])).all()
