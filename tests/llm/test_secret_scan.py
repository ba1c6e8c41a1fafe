"""Tests for secret detection and redaction. All credentials are fake, generated from random characters."""

import random
import re
import string

import pytest

from boxframe.llm import queries
from boxframe.llm.secret_examples import generate_synthetic_findings
from boxframe.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, load


def made_up(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


FAKE_HEX_SECRET = made_up(0, 40, "0123456789abcdef")


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(spark)


def test_distinguishes_credentials_from_benign_random_looking_strings(spark, model):
    key_block = f"-----BEGIN RSA PRIVATE KEY-----\n{made_up(1, 64)}\n{made_up(2, 64)}\n-----END RSA PRIVATE KEY-----"
    secrets = {
        f'token = "{FAKE_HEX_SECRET}"': FAKE_HEX_SECRET,
        f"export STRIPE_SECRET={made_up(3, 32)}": made_up(3, 32),
        f"use ghp_{made_up(4, 36)} to push": f"ghp_{made_up(4, 36)}",
        f"curl -H 'Authorization: Bearer {made_up(5, 48)}'": made_up(5, 48),
        f"mysql://root:{made_up(6, 14)}@db.invalid": made_up(6, 14),
        f"my key:\n{key_block}\nthanks": key_block,
    }
    key_ids = [
        "AKIA" + made_up(n, 16, string.ascii_uppercase + "234567") for n in range(300)
    ]
    secrets |= {f"with {key_id} as before": key_id for key_id in key_ids}
    passwords = [made_up(n, 18, "0123456789abcdef") for n in range(300)]
    secrets |= {
        f"log in with password={password} as before": password for password in passwords
    }
    benign_texts = [
        f"fixed in commit {FAKE_HEX_SECRET}",
        f'sha1 = "{FAKE_HEX_SECRET}"',
        'api_key = "YOUR_API_KEY_HERE"',
        "password = read_password_from_keyring",
        "the secret: friendship",
        "request 123e4567-e89b-12d3-a456-426614174000 failed",
        "see reports/2024/quarterly-results-overview",
    ]
    for row in find_secrets(
        documents(spark, enumerate([*secrets, *benign_texts])), model
    ).collect():
        assert "".join(
            row.text[span.start : span.end] for span in row.secrets
        ) == secrets.get(row.text, "")


def test_model_is_accurate_on_held_out_findings(spark, model):
    held_out_df = generate_synthetic_findings(
        spark, model.features.dictionary, 1000, seed=1
    )
    predictions_df = find_secrets(
        held_out_df.selectExpr("before || value || after AS text", "path", "is_secret"),
        model,
        "path",
    )
    assert predictions_df.filter("is_secret = (size(secrets) > 0)").count() >= 970


def test_model_learns_false_positive_paths_from_labeled_findings(spark):
    path_labels = [("src/a.py", True), ("tests/a.py", False)]
    labeled_rows = [
        ("token = ", made_up(n, 30), None, *path_labels[n % 2]) for n in range(200)
    ]
    schema = "before STRING, value STRING, after STRING, path STRING, is_secret BOOLEAN"
    findings = spark.createDataFrame([*labeled_rows, (None,) * 5], schema)
    docs = documents(
        spark,
        [
            (1, f"token = {FAKE_HEX_SECRET}", None, "tests/b.py"),
            (2, f"token = {FAKE_HEX_SECRET}", None, "lib/b.py"),
        ],
    )
    result = find_secrets(docs, fit_secret_model(spark, findings))
    assert_same_rows(result.selectExpr("doc_id", "size(secrets)"), [(1, 0), (2, 1)])
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        fit_secret_model(spark, findings.filter("is_secret"))


def test_redacts_edge_case_rows_independently(spark, model):
    secret_text = f'é😀 token = "{FAKE_HEX_SECRET}".'
    long_text = generate_text(0, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, secret_text),
        (3, secret_text),
        (None, secret_text),
        (4, f"{long_text} {secret_text}"),
        (5, "7" * 300_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_secrets(docs, model, replacement="#")
    assert redacted_df.columns == docs.columns
    expected = [
        (doc_id, text and text.replace(FAKE_HEX_SECRET, "#"), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "secrets"), expected)
    assert redact_secrets(documents(spark, []), model).collect() == []


def test_query_finds_exactly_the_token_assignments_in_sample_data(spark, sample_dir):
    expected = []
    for doc in load(sample_dir, "documents"):
        spans = [
            match.span(1) for match in re.finditer(r'(?i)token = "(\w+)"', doc["text"])
        ]
        expected.append(
            (
                doc["doc_id"],
                len(spans),
                ",".join(f"assignment:{start}:{end}" for start, end in spans),
            )
        )
    assert any(n_secrets for _, n_secrets, _ in expected)
    assert_same_rows(
        queries.secrets(spark, sample_dir).select("doc_id", "n_secrets", "spans"),
        expected,
    )
