"""Format parsers that distinguish private keys and tokens from other high-entropy data."""

from __future__ import annotations

import base64
import json

PEM_START = b"-----BEGIN "

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DEPTH = 24
# Large enough for a 16,384-bit RSA key in any of the formats without a length prefix.
_MAX_KEY_BYTES = 1 << 15
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

DerFields = list[tuple[int, memoryview]]


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring a dangling final character."""
    text = text.rstrip("=")
    return base64.urlsafe_b64decode(text[: len(text) - (len(text) % 4 == 1)] + "==")


def estimate_key_size(header: bytes) -> int:
    """Return how many bytes to decode given a candidate's first 16, or 0 if it cannot be a key."""
    if header.startswith((_OPENSSH_MAGIC, PEM_START)):
        return _MAX_KEY_BYTES
    width = (
        max(header[1] - 0x80, 0)
        if len(header) >= 8 and header[0] == _SEQUENCE
        else None
    )
    if (
        width is None
        or width > 2
        or not header[2 + width :].startswith((b"\x02\x01", b"\x30"))
    ):
        return 0
    return 2 + width + (int.from_bytes(header[2 : 2 + width]) if width else header[1])


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size of the private key at the start of ``data``, or None.

    Certificates and public keys are also well formed, but are not secrets and are not reported.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_private_key", _openssh_size(data)
        tag, body, size = _parse_der_field(memoryview(data), 0)
        key_type = _key_kind(_parse_der_fields(body)) if tag == _SEQUENCE else None
    except ValueError:
        return None
    return (key_type, size) if key_type else None


def detect_jwt(parts: list[str]) -> tuple[str, int] | None:
    """Return the type and part count of the JWT that starts the dot-separated parts, or None."""
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return None
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return None
    if "enc" in header:
        return ("encrypted_token", 5) if len(parts) >= 5 and all(parts[2:5]) else None
    # HMAC-SHA256 produces the shortest valid signature, at 32 bytes.
    return ("signed_token", 3) if len(decode_base64(parts[2])) >= 32 else None


def _parse_der_field(data: memoryview, offset: int) -> tuple[int, memoryview, int]:
    """Return the tag, content and end offset of the DER field at ``offset``."""
    if offset + 2 > len(data):
        raise ValueError("no room for a tag and a length")
    length, start = data[offset + 1], offset + 2
    if length & 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4:
            raise ValueError("no definite length")
        length = int.from_bytes(data[start : start + width])
        start = start + width
    if start + length > len(data):
        raise ValueError("a field overruns its parent")
    return data[offset], data[start : start + length], start + length


def _parse_der_fields(body: memoryview, depth: int = 0) -> DerFields:
    """Parse DER fields that must span ``body`` exactly, validating nested fields recursively."""
    if depth > _MAX_DEPTH:
        raise ValueError("nested deeper than any key")
    fields, offset = [], 0
    while offset < len(body):
        tag, content, offset = _parse_der_field(body, offset)
        if tag & _CONSTRUCTED:
            _parse_der_fields(content, depth + 1)
        fields.append((tag, content))
    return fields


def _algorithm_oid(field: memoryview) -> bytes:
    """Return the leading OID of an algorithm field, or empty bytes if there is none."""
    return b"".join(
        content for tag, content in _parse_der_fields(field)[:1] if tag == _OBJECT_ID
    )


def _key_kind(fields: DerFields) -> str | None:
    """Identify a PKCS #1, #8 or #12, SEC 1 or OpenSSL DSA key from its field layout."""
    tags = [tag for tag, _ in fields]
    if tags == [_SEQUENCE, _OCTETS] and _algorithm_oid(fields[0][1]).startswith(
        _PASSWORD_CIPHERS
    ):
        return "encrypted_private_key"
    version = int.from_bytes(fields[0][1]) if tags[:1] == [_INTEGER] else None
    if version in (0, 1) and tags[:9] == [_INTEGER] * 9:
        return "rsa_private_key"
    if version == 0 and tags == [_INTEGER] * 6:
        return "dsa_private_key"
    if version == 1 and tags[1:2] == [_OCTETS] and len(fields[1][1]) >= 20:
        return "ec_private_key"
    if (
        version in (0, 1)
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _algorithm_oid(fields[1][1])
    ):
        return "pkcs8_private_key"
    if version == 3 and tags[1:2] == [_SEQUENCE] and _algorithm_oid(fields[1][1]):
        return "pkcs12_key_store"
    return None


def _openssh_size(data: bytes) -> int:
    """Return the key size by scanning the cipher, KDF, options, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a string overruns the key")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return skip_strings(offset + 4, int.from_bytes(data[offset : offset + 4]) + 1)
