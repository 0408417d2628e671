"""Tests for secret scanning and redaction. All credentials and hosts are fake."""

import random
import re
from hashlib import sha256

from leasemill.llm.credentials import find_credentials, redact_credentials
from leasemill.llm.queries import secret_report
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_rows,
    make_documents_df,
    load_sample_rows,
    write_documents,
)

KEY_ID = "AKIA" + "MADEUP00" * 2
BLOB = "MadeUp0/" * 5
HEX = "0badc0de" * 3
MAIL, IP = "ann@a.test", "192.0.2.1"
HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]
PROXIMITY_CASES = {
    f"é😀 {KEY_ID} then {BLOB}": [("access", KEY_ID), ("blob", BLOB)],
    f"{BLOB}{' ' * 200}{KEY_ID}": [("blob", BLOB), ("access", KEY_ID)],
    f"{BLOB}{' ' * 201}{KEY_ID}": [("access", KEY_ID)],
    f"{KEY_ID}\n \n{BLOB}": [("access", KEY_ID)],
    f"see: {BLOB} at https://docs.test/{BLOB}": [],
    "user: ann, host: db.test": [],
    "DB_USER=ann\npwd=x!y\nhost=db.test:54": [
        ("login", "ann"),
        ("passcode", "x!y"),
        ("endpoint", "db.test:54"),
    ],
    "[one]\nuser=ann\n[two]\npwd=x!y": [],
    "user=ann pwd=${FROM_ENV}": [],
    "pg://ann:x!y@db.test/shop": [
        ("login", "ann"),
        ("passcode", "x!y"),
        ("endpoint", "db.test"),
    ],
    "login=ann password=madeup1": [("login", "ann"), ("assign", "madeup1")],
    "login=ann password=madeup1!x": [
        ("login", "ann"),
        ("assign", "madeup1"),
        ("passcode", "madeup1!x"),
    ],
    f"https://git.test/commit/{HEX} by <ann@a.test>": [("hex", HEX)],
    "ann@a.test:x!y9": [("mailbox", "ann@a.test"), ("passcode", "x!y9")],
    "git@a.test:ann/repo on 192.0.2.1": [],
    f"user: {MAIL} host: {IP} pwd: x!y": [
        ("login", MAIL),
        ("endpoint", IP),
        ("passcode", "x!y"),
    ],
    f"Ask {MAIL}, token=madeup1 on {IP}.": [
        ("mailbox", MAIL),
        ("assign", "madeup1"),
        ("endpoint", IP),
    ],
}


def jumble(seed):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        "= '",
        '":',
        " ",
        "\n",
        "é😀",
        "ab",
        "12345",
        "AKIA",
        ".",
    ]
    return "".join(
        random.Random(seed).choices(
            [*fragments, KEY_ID, KEY_ID[:-1], HEX, HEX[:-1]], k=40
        )
    )


def test_high_confidence_spans_match_reference(spark, tmp_path):
    texts = [*map(jumble, range(300)), "token=token = abcdefg", f"é {HEX}" * 5_000]
    rows = (
        load_sample_rows()
        + EDGE_CASE_ROWS
        + make_document_rows(texts, 5000)
        + [(None, HEX, None, None, None)] * 2
    )
    expected = []
    for doc_id, text, *_ in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(
                HIGH_CONFIDENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        formatted_spans = [span[2] for span in spans]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(formatted_spans).encode()).hexdigest(),
                formatted_spans,
            )
        )
    report_df = secret_report(spark, write_documents(tmp_path, rows))
    high_confidence_expr = "regexp_extract_all(spans, '(assign|access|hex)[0-9:]+', 0)"
    assert_rows(
        report_df.selectExpr(*report_df.columns[:5], high_confidence_expr), expected
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))


def test_low_confidence_matches_require_nearby_supporting_match_in_same_scope(spark):
    rows = find_credentials(
        make_documents_df(spark, make_document_rows(PROXIMITY_CASES))
    ).collect()
    actual = {
        row.text: [
            (kind, row.text[start:end]) for kind, _, end, start in row.credentials
        ]
        for row in rows
    }
    assert actual == PROXIMITY_CASES


def test_redacts_credentials(spark):
    cases = {
        f'é😀 token = "{HEX}" ü {KEY_ID}': 'é😀 token = "[REDACTED]" ü [REDACTED]',
        f"secret=x{HEX}x{HEX}x end": "secret=[REDACTED] end",
        "pg://ann:x!y@db.test/shop": "pg://[REDACTED]:[REDACTED]@[REDACTED]/shop",
        HEX: "[REDACTED]",
        "a" * 20_000: "[REDACTED]",
        "note: nothing": "note: nothing",
    }
    rows = (
        make_document_rows(cases) * 2 + [(None, HEX, None, None, None)] + EDGE_CASE_ROWS
    )
    passthrough_values = ("mine",) * len(CLASHING_COLUMNS)
    expected = [
        (doc_id, cases.get(text, text), *rest, *passthrough_values)
        for doc_id, text, *rest in rows
    ]
    assert_rows(redact_credentials(make_documents_df(spark, rows)), expected)


def test_empty_table(spark):
    assert_rows(find_credentials(make_documents_df(spark, [])), [])
