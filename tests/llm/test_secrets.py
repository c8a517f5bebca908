"""Test secret scanning and redaction. All keys, tokens and passwords are dummy test values."""

from __future__ import annotations

import base64
import json
import textwrap
from random import Random

import pytest

from leadledger.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets, scan
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

random_bytes = Random(9).randbytes


def encode_der(tag, *contents):
    body = b"".join(contents)
    length_bytes = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + body


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, line_break="\n"):
    lines = [
        "-----BEGIN PRIVATE KEY-----",
        *textwrap.wrap(encode_base64(data), 64),
        "-----END PRIVATE KEY-----",
    ]
    return line_break.join(lines)


def make_token(header, *parts):
    encoded = map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return b".".join(encoded).decode().replace("=", "")


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


ALGORITHM = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
RSA = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    *(encode_der(0x02, random_bytes(64)) for _ in range(8)),
)
PKCS8 = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    ALGORITHM,
    encode_der(0x04, encode_der(0x04, random_bytes(32))),
)
EC = encode_der(
    0x30,
    encode_der(0x02, b"\1"),
    encode_der(0x04, random_bytes(32)),
    encode_der(0xA0, encode_der(0x06, random_bytes(8))),
)
CIPHER = encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d")))
OPENSSH = b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
OPENSSH += encode_ssh_strings(random_bytes(51), random_bytes(144))

TRUE_SECRETS = [
    ("rsa_private_key", encode_pem(RSA)),
    ("rsa_private_key", encode_pem(RSA, "\\n")),
    ("rsa_private_key", encode_base64(encode_pem(RSA).encode())),
    ("pkcs8_private_key", encode_base64(PKCS8)),
    ("pkcs8_private_key", PKCS8.hex().upper()),
    ("ec_private_key", EC.hex(":")),
    (
        "encrypted_private_key",
        encode_pem(
            encode_der(0x30, CIPHER, encode_der(0x04, random_bytes(200))), "\r\n  "
        ),
    ),
    ("openssh_private_key", encode_pem(OPENSSH)),
    ("signed_token", make_token({"alg": "HS256"}, b"{}", random_bytes(32))),
    (
        "encrypted_token",
        make_token(
            {"alg": "dir", "enc": "A256GCM"}, b"", *map(random_bytes, (12, 40, 16))
        ),
    ),
]
NON_SECRETS = [
    encode_pem(RSA[:-9]),
    encode_pem(RSA[:8] + b"\x41" + RSA[9:]),
    encode_pem(OPENSSH[:-40]),
    encode_base64(encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(33)))),
    "MIIE" + encode_base64(random_bytes(300)),
    make_token({"alg": "none"}, b"{}", random_bytes(32)),
    make_token({"type": "no algorithm"}, b"{}", random_bytes(32)),
    make_token({"alg": "HS256"}, b"{}", b"short"),
]


@pytest.mark.parametrize(("kind", "secret"), TRUE_SECRETS, ids=range(len(TRUE_SECRETS)))
def test_detects_exact_span_of_well_formed_secret(kind, secret):
    assert scan(f"é😀 {secret}. And more words follow") == [(kind, 3, 3 + len(secret))]


@pytest.mark.parametrize("text", NON_SECRETS, ids=range(len(NON_SECRETS)))
def test_structural_validation_rejects_non_secrets(text):
    assert [span for span in scan(text + ".") if span[0] not in PATTERN_KINDS] == []


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 API_Key' : \"" + "x" * 12, [("assign", 2, 26)]),
        ("passwd=" + "x" * 11, []),
        ("token=token: " + "x" * 12, []),
        ("ſecret=" + "x" * 12, []),
        ("AKIA" + "Z" * 13 + " AKIA" + "Z" * 14, [("access", 18, 36)]),
        ("a" * 15 + " secret=" + "0" * 16, [("assign", 16, 39), ("hex", 23, 39)]),
    ],
)
def test_patterns(text, spans):
    assert scan(text) == spans


def test_scans_full_text_of_every_row(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(secret for _, secret in TRUE_SECRETS),
        *NON_SECRETS,
        "TOKEN=" + "x" * 12,
    ]
    texts += [
        generate_text(Random(0), 30_000) + encode_pem(EC),
        "MI" * 5_000,
        "eyJ" * 5_000,
    ]
    rows = [*enumerate(texts), (None, "f" * 16), (None, "f" * 16)]
    expected = sort_rows((doc_id, scan(text or "")) for doc_id, text in rows)
    assert collect_sorted(find_secrets(documents(spark, rows))) == expected
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = f"😀 token={'a' * 20} and {encode_pem(RSA)}!"
    input_df = documents(spark, enumerate([text, *EDGE_CASE_TEXTS]))
    redacted_df = redact_secrets(input_df, marker="#")
    assert redacted_df.dtypes == input_df.dtypes
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(["😀 # and #!", *EDGE_CASE_TEXTS])
    )


def test_redacts_all_secrets_in_long_text(spark):
    input_df = documents(
        spark, [(1, "é 0123456789abcdef\n" * 100_000), (2, "no token here")]
    )
    redacted_rows = collect_sorted(
        redact_secrets(input_df, marker="#"), "doc_id", "text"
    )
    assert redacted_rows == [(1, "é #\n" * 100_000), (2, "no token here")]
