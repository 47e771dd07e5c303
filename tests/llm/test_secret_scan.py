"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tallyhouse.llm import queries, secret_scan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_rows,
    create_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import column

FAKE_ACCESS_KEY = "AKIA" + "MADEUP7" * 2
FAKE_SECRET_KEY = "Zq8" * 10
FAKE_HEX_SECRET = "0a" * 16

HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def assert_high_confidence_spans(spark, data_dir):
    expected = Counter()
    for doc in read_rows(data_dir, "documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(
                HIGH_CONFIDENCE_RULES
            )
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[1]) >= min_length
        )
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        serialized = ",".join(span[2] for span in spans)
        expected[
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ] += 1
    findings = queries.secret_findings(spark, data_dir).collect()
    high_confidence_pattern = r"(?:assign|access|hex):\d+:\d+"
    assert (
        Counter(
            (*r[:5], ",".join(re.findall(high_confidence_pattern, r.spans)))
            for r in findings
        )
        == expected
    )


def test_high_confidence_spans_match_reference_regexes(spark, any_corpus):
    assert_high_confidence_spans(spark, any_corpus)


def test_high_confidence_spans_match_reference_on_random_fragments(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "SECRET",
        "api_key",
        "passwd",
        "user",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        "ABC123",
        FAKE_HEX_SECRET[:16],
        FAKE_HEX_SECRET[:15],
        "short",
        "://",
        "@",
        "toKen=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)]
    texts += ["token=secret: abcdefghij", f"😀 token={FAKE_HEX_SECRET} " * 20_000]
    docs = [{"doc_id": n % 500 or None, "text": text} for n, text in enumerate(texts)]
    assert_high_confidence_spans(
        spark, write_corpus(tmp_path, documents=docs + docs[:50])
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'😀 token = "{FAKE_HEX_SECRET}"': "assign:2:43,hex:11:43",
        "user=bob password=longenough": "account:5:8,assign:9:28",
        f"{FAKE_HEX_SECRET}api_key={FAKE_ACCESS_KEY}": "hex:0:33,assign:32:58,access:40:58",
    }
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(cases)]
    findings_df = queries.secret_findings(spark, write_corpus(tmp_path, documents=docs))
    assert column(findings_df, "spans", order="doc_id") == list(cases.values())


def test_high_confidence_spans_match_reference_with_unicode_and_control_characters(
    spark, tmp_path
):
    rng = random.Random(6)
    fragments = [*"\0\r\n\t\x0b\x85\xa0\u2028\ufeff\ufffd\u0301\u212aİıſßΣ𐐀'\"=: \\"]
    fragments += [
        "TOKEN=",
        "to\u212aen=",
        "ſecret=",
        "APIKEY : '",
        "passwd",
        "1234567",
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(1500)]
    docs = [{"doc_id": n, "text": text} for n, text in enumerate([*texts, None])]
    assert_high_confidence_spans(spark, write_corpus(tmp_path, documents=docs))


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    key_pair = [("access", FAKE_ACCESS_KEY), ("key", FAKE_SECRET_KEY)]
    cases = {
        f"see {FAKE_SECRET_KEY} at https://files.test/x": [],
        "user=alice on host=db.test": [],
        "pwd=hunter2": [],
        f"client_id={FAKE_SECRET_KEY} key_id={FAKE_SECRET_KEY}": [],
        f"😀 {FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": key_pair,
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY}": key_pair[::-1],
        f"{FAKE_ACCESS_KEY}{'é' * 200}{FAKE_SECRET_KEY}": key_pair,
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": key_pair,
        f"{FAKE_SECRET_KEY}{' ' * 195}user=bob": [
            ("key", FAKE_SECRET_KEY),
            ("account", "bob"),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 196}user=bob": [],
        f"user=bob{'é' * 200}{FAKE_SECRET_KEY}": [
            ("account", "bob"),
            ("key", FAKE_SECRET_KEY),
        ],
        f"user=bob{' ' * 201}{FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": key_pair,
        f"{FAKE_ACCESS_KEY}\r\n \r\n{FAKE_SECRET_KEY}": key_pair[:1],
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{FAKE_SECRET_KEY}": key_pair[:1],
        f"{FAKE_ACCESS_KEY} https://api.test": key_pair[:1],
        f"{FAKE_HEX_SECRET} https://api.test/v1": [
            ("hex", FAKE_HEX_SECRET),
            ("endpoint", "api.test"),
        ],
        "user: bob password=longenough": [("account", "bob"), ("assign", "longenough")],
        "db://ann:pw!1@db.test:5432/x": [
            ("account", "ann"),
            ("password", "pw!1"),
            ("endpoint", "db.test:5432"),
        ],
    }
    scanned_rows = secret_scan.find_secrets(
        create_documents_df(spark, list(cases))
    ).collect()
    actual = {
        r.text: [(s.kind, r.text[s.start : s.end]) for s in r.spans]
        for r in scanned_rows
    }
    assert actual == cases


def test_high_confidence_identifier_flags_all_secrets_in_its_scope(spark):
    # These settings and credentials are synthetic test data.
    settings = "\nretries=3" * 500 + "\n"
    prefix = "aws_secret_access_key="
    cases = {
        f"{FAKE_ACCESS_KEY}{settings}{prefix}{FAKE_SECRET_KEY}": f"#{settings}{prefix}#",
        f"{prefix}{FAKE_SECRET_KEY}{settings}{FAKE_ACCESS_KEY}": f"{prefix}#{settings}#",
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}{settings}pwd=hunter2 host=db.test": f"# #{settings}pwd=# host=#",
        f"{FAKE_ACCESS_KEY}{settings}\n{prefix}{FAKE_SECRET_KEY}": f"#{settings}\n{prefix}{FAKE_SECRET_KEY}",
        f"{FAKE_ACCESS_KEY}{settings}[two]\n{prefix}{FAKE_SECRET_KEY}": f"#{settings}[two]\n{prefix}{FAKE_SECRET_KEY}",
        f"{FAKE_HEX_SECRET}{settings}{prefix}{FAKE_SECRET_KEY}": f"#{settings}{prefix}{FAKE_SECRET_KEY}",
        f"user=bob{settings}{prefix}{FAKE_SECRET_KEY}": f"user=bob{settings}{prefix}{FAKE_SECRET_KEY}",
    }
    scanned_df = secret_scan.find_secrets(create_documents_df(spark, list(cases)))
    redacted_df = scanned_df.withColumn(
        "text", secret_scan.redact_spans(col("text"), col("spans"), "#")
    )
    assert column(redacted_df, "text", order="doc_id") == list(cases.values())


def test_redaction_masks_exactly_the_detected_spans(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        FAKE_HEX_SECRET: "#",
        f'é😀 token = "{FAKE_HEX_SECRET}" ü {FAKE_ACCESS_KEY}.': 'é😀 token = "#" ü #.',
        f"secret=x{FAKE_HEX_SECRET}-{FAKE_HEX_SECRET}x end": "secret=# end",
        "login=root password=abcdefgh!? end": "login=# password=# end",
    }
    scanned_df = secret_scan.find_secrets(
        with_conflicting_columns(create_documents_df(spark, list(cases)))
    )
    redacted_df = scanned_df.withColumn(
        "text", secret_scan.redact_spans(col("text"), col("spans"), "#")
    )
    assert column(redacted_df, "text", order="doc_id") == list(cases.values())
    assert_conflicting_columns_preserved(scanned_df, "spans")
