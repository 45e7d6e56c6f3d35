"""Tests for secret scanning. All keys, tokens and passwords are synthetic (sequential bytes or dummy text)."""

import base64
import hashlib
import json
import re
import textwrap

import pytest

from tallyframe.llm.key_structures import match_private_key
from tallyframe.llm.queries import document_secrets
from tallyframe.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    random_text,
    read_sample_texts,
)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_prefix = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_prefix + content


def field(content):
    return len(content).to_bytes(4) + content


def encode_base64(data):
    return base64.b64encode(data).decode()


def token(header):
    parts = (json.dumps(header).encode(), b'{"sub":"nobody"}', bytes(range(32)))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


NUMBER = encode_der(2, bytes(range(1, 65)))
VERSION = encode_der(2, b"\0")
ALGORITHM = encode_der(0x30, encode_der(6, bytes(range(1, 10))), encode_der(5))
KEYS = {
    "rsa_key": encode_der(0x30, VERSION, *[NUMBER] * 8),
    "dsa_key": encode_der(0x30, VERSION, *[NUMBER] * 5),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, bytes(range(32))),
        encode_der(0xA0, encode_der(6, b"\1\2\3")),
    ),
    "pkcs8_key": encode_der(0x30, VERSION, ALGORITHM, encode_der(4, bytes(range(34)))),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\1\2"), ALGORITHM),
        encode_der(4, bytes(range(99))),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + b"".join([field(b"none"), field(b"none"), field(b""), (1).to_bytes(4)])
    + b"".join([field(bytes(range(51))), field(bytes(range(136)))]),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(3, bytes(range(200))))


def matched_by_definition(text):
    keyword_pattern = r"(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){keyword_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def scan_texts(spark, texts):
    return collect_column_by_id(scan_secrets(make_docs(spark, texts)), "secrets")


def get_confirmed_secrets(spark, texts):
    return [
        [
            (secret.kind, text[secret.start : secret.end])
            for secret in secrets
            if "_" in secret.kind
        ]
        for text, secrets in zip(texts, scan_texts(spark, texts))
    ]


def test_scan_matches_reference_regexes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        '𝒳 PassWord\' : "abcdef" token=short api_key=a=b=c=d ſecret=abcdefg toKen=abcdefg',
        "token=token=abcdef secret: token : abcdefgh",
        f"AKIA{'A' * 15} AKIAAKIA{'0' * 24} {'a' * 23} {'b' * 24}",
        f"{random_text(0, 200_000)} apikey={'0f' * 20}",
    ]
    assert scan_texts(spark, texts) == list(map(matched_by_definition, texts))


def test_detects_private_keys_with_exact_spans_in_every_encoding(spark):
    texts, expected = [], []
    for kind, key in KEYS.items():
        lines = textwrap.wrap(encode_base64(key), 64)
        pem = "\n".join(
            ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----\n"]
        )
        encoded_keys = [
            encode_base64(key),
            "\r\n".join(lines),
            "\\n".join(lines),
            key.hex().upper(),
        ]
        for encoded_key in [*encoded_keys, encode_base64(pem.encode())]:
            texts.append(f"é here it is:\\n{encoded_key}\nand then some words")
            expected.append([(kind, encoded_key)])
    assert get_confirmed_secrets(spark, texts) == expected


def test_ignores_public_keys_malformed_keys_and_invalid_tokens(spark):
    rsa_key = KEYS["rsa_key"]
    texts = [
        encode_base64(PUBLIC_KEY),
        encode_base64(rsa_key[:-9]),
        encode_base64(rsa_key[:8] + b"\x3f" + rsa_key[9:]),
        "M" + "Aa1" * 50_000,
        token({"alg": "none"}),
        token({"name": "no algorithm"}),
        token({"alg": "HS256"}).replace("Oi", "XX"),
    ]
    assert get_confirmed_secrets(spark, texts) == [[]] * len(texts)


def test_detects_signed_jwt_by_header(spark):
    signed_token = token({"typ": "JWT", "alg": "HS256"})
    assert get_confirmed_secrets(spark, [f"Bearer {signed_token}."]) == [
        [("signed_token", signed_token)]
    ]


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_truncated_keys_do_not_match(key):
    assert not any(match_private_key(key[:length]) for length in range(len(key)))


def test_redaction_merges_overlapping_secrets(spark):
    docs_df = make_docs(spark, [f"a token={'0f' * 20} b {'c' * 30}", "clean", None])
    assert collect_column_by_id(redact_secrets(docs_df, "#"), "text") == [
        "a # b #",
        "clean",
        "",
    ]


def test_secrets_report_on_sample_data(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = document_secrets(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = matched_by_definition(texts[row.doc_id])
        spans = ",".join(":".join(map(str, span)) for span in matches)
        counts = [
            sum(span[0] == kind for span in matches)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
