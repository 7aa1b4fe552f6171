"""Tests for the secret scanner against a regex reference implementation. All credentials here are fake."""

import base64
import hashlib
import random
import re
import string
import zlib

from riskfuse.llm import queries
from riskfuse.llm.secrets import FORMAT_RULES, find_secrets
from tests.llm.corpora import make_df, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_scan(doc_id: int, text: str | None) -> tuple:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in matches)
    counts = [sum(i == rule_index for _, i, _ in matches) for rule_index in range(3)]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def test_job_matches_regex_reference(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "secretoken",
        "API_KEY",
        "apikey",
        "ſecret",
        "AKIA",
        "akia",
        "=",
        "=",
        ":",
    ]
    fragments += [
        " ",
        '"',
        "'",
        "\n",
        "é😀",
        "ABCDEF123456",
        "0123456789abcdef",
        "deadbeef" * 3,
        "xyz",
        "7",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(1500)
    ] + make_edge_case_rows()
    rows.append((0, "é " * 500_000 + "token=" + "a" * 100_000))
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [reference_scan(*row) for row in rows]
    assert all(sum(row[column] for row in expected) > 50 for column in (1, 2, 3))
    assert_rows_equal(queries.secret_spans(spark, str(tmp_path)), expected)


def test_token_detection_requires_valid_checksum_or_structure(spark):
    # All these tokens and keys are fake test values and grant no access.
    body = "MadeUpForTheTest" + "0" * 14
    key = bytes.fromhex("0488ade4") + bytes(74)
    crc = encode_base_n(
        zlib.crc32(body.encode()),
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        6,
    )
    base58 = re.sub(
        "[0OIl]", "", string.digits + string.ascii_uppercase + string.ascii_lowercase
    )
    header, claims = (
        base64.urlsafe_b64encode(part).decode().strip("=")
        for part in (b'{"alg":"none"}', b'{"a":1}')
    )
    tokens = {
        "github": f"ghp_{body}{crc}",
        "npm": f"npm_{body}{crc}",
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "wallet": encode_base_n(
            int.from_bytes(
                key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
            ),
            base58,
            111,
        ),
        "jwt": f"{header}.{claims}.{body}",
        "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{body}\n{body}\n-----END EC PRIVATE KEY-----",
    }
    corruption_offsets = dict.fromkeys(tokens, 20) | {"jwt": 4, "private_key": 11}
    corrupted_tokens = [
        f"{tokens[kind][:offset]}X{tokens[kind][offset + 1 :]}"
        for kind, offset in corruption_offsets.items()
    ]
    docs = make_df(
        spark,
        enumerate(
            f"é {token}, then" for token in [*tokens.values(), *corrupted_tokens]
        ),
    )
    findings = (
        find_secrets(docs, FORMAT_RULES)
        .selectExpr("doc_id", "inline(secrets)")
        .drop("value_start")
    )
    assert_rows_equal(
        findings,
        [
            (i, kind, 2, 2 + len(token))
            for i, (kind, token) in enumerate(tokens.items())
        ],
    )


def test_assignment_match_reports_value_start_offset(spark):
    findings = find_secrets(make_df(spark, [(1, "my passwd: 'made-up-1'")]))
    assert_rows_equal(findings.selectExpr("inline(secrets)"), [("assign", 3, 21, 12)])
    assert "Exchange" not in get_physical_plan(findings)


def test_empty_input_returns_no_rows(no_docs):
    assert find_secrets(no_docs).isEmpty()
