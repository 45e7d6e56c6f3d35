"""Structural validation of private keys and signed tokens to filter out false positives."""

from __future__ import annotations

import base64
import json
import re

# DER tags used in keys, mapped to their single-letter codes in a structure string.
DER_TAG_CODES = {0x02: "i", 0x03: "b", 0x04: "o", 0x05: "n", 0x06: "d", 0x30: "s"}
DER_CONSTRUCTED_BIT = 0x20
MAX_DEPTH = 8
# Private key structures per RFC 8017, 5915 and 5958. Public keys and certificates do not match.
KEY_STRUCTURE_PATTERNS = {
    "rsa_key": re.compile(r"i{9}(s\(.*\))?"),
    "dsa_key": re.compile(r"i{6}"),
    "ec_key": re.compile(r"io(x\(.*\))*"),
    "pkcs8_key": re.compile(r"is\(d.*\)o(x.*)?"),
    "encrypted_key": re.compile(r"s\(ds\(.+\)\)o"),
}
OPENSSH_MAGIC = b"openssh-key-v1\0"
PEM_BLOCK_PATTERN = re.compile(
    rb"-----BEGIN ([A-Z ]+)-----([A-Za-z0-9+/=\s]+)-----END \1-----\s*"
)
# Signature algorithms from RFC 7518, 8037 and 8812.
SIGNING_ALGORITHM_PATTERN = re.compile(
    r"[HRPE]S(256|384|512)|ES256K|EdDSA|Ed25519|Ed448"
)


def decode_base64(digits: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, dropping any trailing partial byte."""
    usable_length = len(digits) - (len(digits) % 4 == 1)
    return base64.urlsafe_b64decode(digits[:usable_length] + "==")


def match_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return "openssh_key", _find_openssh_key_end(data)
        if pem_match := PEM_BLOCK_PATTERN.match(data):
            key_match = match_private_key(base64.b64decode(pem_match[2]))
            return key_match and (key_match[0], pem_match.end())
        tag, start, end = _parse_der_element(data, 0, len(data))
        structure = (
            _describe_der_structure(data, start, end)
            if DER_TAG_CODES.get(tag) == "s"
            else ""
        )
    except ValueError:
        return None
    matching_kinds = (
        kind
        for kind, pattern in KEY_STRUCTURE_PATTERNS.items()
        if pattern.fullmatch(structure)
    )
    return next(((kind, end) for kind in matching_kinds), None)


def is_signed_token(token: str) -> bool:
    """Check that a JWT candidate has valid base64 lengths and a known ``alg`` in its header."""
    parts = token.split(".")
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return False
    has_signing_alg = isinstance(header, dict) and SIGNING_ALGORITHM_PATTERN.fullmatch(
        str(header.get("alg"))
    )
    return bool(has_signing_alg) and all(len(part) % 4 != 1 for part in parts)


def _parse_der_element(data: bytes, offset: int, limit: int) -> tuple[int, int, int]:
    """Return the tag, content start and content end of the DER element at ``offset``."""
    tag, length = data[offset : offset + 2]
    start = offset + 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[offset + 2 : start], "big")
        if length < 0x80:
            raise ValueError("a length isn't in its shortest form")
    if start + length > limit:
        raise ValueError("an element is longer than what holds it")
    return tag, start, start + length


def _describe_der_structure(
    data: bytes, offset: int, limit: int, depth: int = 0
) -> str:
    """Return a structure string, e.g. ``is(dn)o``, for DER elements that exactly fill a range."""
    if depth > MAX_DEPTH:
        raise ValueError("no key is nested this deep")
    parts = []
    while offset < limit:
        tag, start, offset = _parse_der_element(data, offset, limit)
        parts.append(DER_TAG_CODES.get(tag, "x"))
        if tag & DER_CONSTRUCTED_BIT:
            parts.append(f"({_describe_der_structure(data, start, offset, depth + 1)})")
    return "".join(parts)


def _find_openssh_key_end(data: bytes) -> int:
    """Return the offset after the cipher, KDF, KDF options, one public key and private section."""

    def skip_field(offset: int) -> int:
        end = offset + 4 + int.from_bytes(data[offset : offset + 4], "big")
        if end > len(data):
            raise ValueError("a field is longer than the key")
        return end

    offset = skip_field(skip_field(skip_field(len(OPENSSH_MAGIC))))
    if int.from_bytes(data[offset : offset + 4], "big") != 1:
        raise ValueError("such a file holds one key")
    return skip_field(skip_field(offset + 4))
