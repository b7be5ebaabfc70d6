"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
from collections import Counter
from hashlib import sha256

from stopclock.llm.queries import secret_spans
from stopclock.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

SECRET_CASES = {
    'db_pwd = "Zx81!kq-77"': [("literal", "Zx81!kq-77", "db_pwd")],
    "const clientSecret: string = `Zx81!kq-77`;": [
        ("literal", "Zx81!kq-77", "clientSecret")
    ],
    '{"auth": {"AccessKey": "Zx81\\"kq-77"}}': [
        ("literal", 'Zx81\\"kq-77', "AccessKey")
    ],
    "db:\n  passphrase: Zx81!kq-77\n  host: db1.test": [
        ("literal", "Zx81!kq-77", "passphrase")
    ],
    "$conf['pass'] => 'Zx81!kq-77'": [("literal", "Zx81!kq-77", "pass")],
    "<credentials>Zx81!kq-77</credentials>": [("literal", "Zx81!kq-77", "credentials")],
    "ENV SIGNING_KEY Zx81!kq-77": [("literal", "Zx81!kq-77", "SIGNING_KEY")],
    "run --db-pass=Zx81!kq-77 now": [("literal", "Zx81!kq-77", "db-pass")],
    'dsn = "Server=db1;Pwd=Zx81!kq-77;"': [("literal", "Zx81!kq-77", "Pwd")],
    'Note: pwd = "Zx81!kq-77"': [("literal", "Zx81!kq-77", "pwd")],
    'Note: pwd="Zx81!kq-77"': [("literal", "Zx81!kq-77", "pwd")],
    'Set pwd = "Zx81!kq-77". Then restart.': [("literal", "Zx81!kq-77", "pwd")],
    'pwd = os.environ.get("PWD", "Zx81!kq-77")': [("literal", "Zx81!kq-77", "pwd")],
    'a = "Zx81"\nb = a\npwd := b + "!kq-77"': [
        ("constant", "Zx81", "pwd"),
        ("literal", "!kq-77", "pwd"),
    ],
    'A=Zx81!kq-77\nexport PWD="${A}"': [("constant", "Zx81!kq-77", "PWD")],
    'pwd = "Zx8"\npwd += "1!kq-77"': [
        ("constant", "Zx8", "pwd"),
        ("literal", "1!kq-77", "pwd"),
    ],
}
NON_SECRET_CASES = [
    'colour = "Zx81!kq-77"',
    'pwd_file = "/etc/Zx81"',
    'tokenizer = "byte-level-50k"',
    'pwd = "<your password>"',
    'pwd = "********"',
    "pwd = ${UNKNOWN_NAME}",
    "pwd = settings.database_password",
    'a = "Zx81!kq-77"\na = read_line()\npwd = a',
    'if pwd == "Zx81!kq-77":',
    "The secret: patience.",
]


def base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(2))
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_literals_propagated_to_sensitive_names(spark):
    rows = scan_secrets(
        create_documents_df(spark, enumerate([*SECRET_CASES, *NON_SECRET_CASES]))
    ).collect()
    secrets_by_text = {
        row.text: [
            (s.kind, row.text[s.start : s.end], s.target)
            for s in row.secrets
            if s.target
        ]
        for row in rows
    }
    assert secrets_by_text == SECRET_CASES | {text: [] for text in NON_SECRET_CASES}


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(8)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\U0001f68b",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    rows = scan_secrets(create_documents_df(spark, enumerate(texts))).collect()
    assert {secret.kind for row in rows for secret in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        assert [
            secret[:3] for secret in row.secrets if not secret.target
        ] == base_spans(row.text)


def test_redaction_merges_overlapping_secrets_and_is_idempotent(spark):
    (row,) = scan_secrets(
        create_documents_df(
            spark, [(1, f'é token = "{"ab12" * 8}" and AKIA{"Q7" * 8}.')]
        )
    ).collect()
    assert row.redacted_text == 'é token = "[SECRET]" and [SECRET].'
    assert (
        scan_secrets(create_documents_df(spark, [(1, row.redacted_text)]))
        .first()
        .secrets
        == []
    )


def test_edge_case_and_adversarial_texts_are_unchanged(spark):
    adversarial_texts = [
        "a=" * 100_000,
        'a="b"\n' + "a = a + a\n" * 5_000,
        "a: " * 50_000,
    ]
    adversarial_texts += ["a='''" + "x" * 100_000, "<a>" * 50_000]
    documents = make_edge_case_documents() + list(enumerate(adversarial_texts))
    assert collect_multiset(
        scan_secrets(with_conflicting_columns(create_documents_df(spark, documents))),
        "doc_id",
        "redacted_text",
    ) == Counter(documents)
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_reported_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    texts = [
        f'\U0001f68b Token = "{"ab12" * 6}" AKIA{"Q7" * 8}',
        f"{'0' * 24}api_key:xxxxxx",
        "token=short",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected_base_spans = [
        "assign:2:35,hex:11:35,access:37:57",
        "hex:0:25,assign:24:38",
        "",
        "",
    ]
    assert [row[1:4] for row in rows] == [(1, 1, 1), (1, 0, 1), (0, 0, 0), (0, 0, 0)]
    assert [row.base_sha256 for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in expected_base_spans
    ]
    assert rows[0].spans == "assign:2:35,hex:11:35,literal:11:35,access:37:57"
