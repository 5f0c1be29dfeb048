"""Checksum validators for credentials and account numbers, based on their public formats."""

from __future__ import annotations

import base64
import hashlib
import json
import string
import zlib

_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabet and generator polynomial of Bech32 (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_base62_crc32(token: str) -> bool:
    """Check that the last six characters are the base62 CRC-32 of the payload after the prefix."""
    body = token.rpartition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def has_hex_crc32(token: str) -> bool:
    """Check that a `<body>_<checksum>` token ends with the body's CRC-32 in little-endian hex."""
    body, _, checksum = token.rpartition("_")
    return bytes.fromhex(checksum) == zlib.crc32(body.encode()).to_bytes(4, "little")


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(token, _BASE58)
    decoded = number.to_bytes(-(-number.bit_length() // 8))
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    remainder = 1
    for value in [*values, *map(_BECH32.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def has_jose_header(token: str) -> bool:
    """Check that a JWT header decodes and contains `alg`. Verifying the signature needs the key."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
