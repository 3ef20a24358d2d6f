"""Salted password hashes in the ``sha256$<salt>$<hex>`` format.

The stored value is ``sha256$`` + salt + ``$`` + the lower-case hex
HMAC-SHA256 (RFC 2104) of the UTF-8 password keyed by the UTF-8 salt.
This is the format of a widely used Python web toolkit's ``sha256``
method.  One round of SHA-256 is far too fast for new password storage;
the format exists here so that stored accounts keep verifying.

Spark has no HMAC function, so the construction is spelled out with
``sha2``: the key is padded to the 64-byte block, XOR-ed with the inner
and outer pad bytes, and the two hashes are nested.
Everything stays in JVM expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
# The inner and outer pad bytes of RFC 2104, repeated over four bytes.
INNER_PAD_WORD = 0x36363636
OUTER_PAD_WORD = 0x5C5C5C5C
METHOD = "sha256"
SALT_LENGTH = 16
# Salt characters: ASCII letters and digits.
SALT_ALPHABET = string.ascii_letters + string.digits


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _padded_ascii_key(key: Column, word: int) -> Column:
    """``_padded_key`` of a text of ASCII characters that fits the block.

    XOR with one byte swaps characters, so ``translate`` does it in one pass.
    It cannot give the character 0, which a stand-in outside ASCII replaces.
    """
    pad, stand_in = word & 0xFF, "\u0080"
    swapped = "".join(stand_in if c == pad else chr(c ^ pad) for c in range(128))
    # Only the key itself is swapped: the zeros after it become the pad byte.
    text = F.rpad(F.translate(key, "".join(map(chr, range(128))), swapped), BLOCK_BYTES, chr(pad))
    return F.encode(F.replace(text, F.lit(stand_in), F.lit("\0")), "UTF-8")


def _padded_key(key_bytes: Column, word: int) -> Column:
    """The block-sized key XOR-ed with a repeated pad word, as BINARY.

    The key's hex text is cut into 8-digit words once; the lambda only
    reads its own word, so nothing outside it is re-evaluated per word.
    """
    short_key = F.when(
        F.octet_length(key_bytes) > BLOCK_BYTES, F.unhex(F.sha2(key_bytes, 256))
    ).otherwise(key_bytes)
    key_hex = F.rpad(F.hex(short_key), BLOCK_BYTES * 2, "0")
    words = F.transform(
        F.regexp_extract_all(key_hex, F.lit("([0-9A-F]{8})"), 1),
        lambda w: F.lpad(F.hex(F.conv(w, 16, 10).cast("bigint").bitwiseXOR(F.lit(word))), 8, "0"),
    )
    return F.unhex(F.array_join(words, ""))


def hmac_sha256_hex(key: Column | str, message: Column | str) -> Column:
    """Lower-case hex HMAC-SHA256 of UTF-8 ``message`` keyed by UTF-8 ``key``."""
    key = _col(key)
    key_bytes = F.encode(key, "UTF-8")
    msg_bytes = F.encode(_col(message), "UTF-8")
    simple = (F.octet_length(key) <= BLOCK_BYTES) & (F.octet_length(key) == F.length(key))
    inner_key, outer_key = (
        F.when(simple, _padded_ascii_key(key, word)).otherwise(_padded_key(key_bytes, word))
        for word in (INNER_PAD_WORD, OUTER_PAD_WORD)
    )
    inner = F.sha2(F.concat(inner_key, msg_bytes), 256)
    return F.sha2(F.concat(outer_key, F.unhex(inner)), 256)


def format_hash(salt: Column | str, password: Column | str) -> Column:
    """The stored form ``sha256$<salt>$<hmac hex>`` (null for a null password)."""
    s = _col(salt)
    return F.when(
        _col(password).isNotNull(),
        F.concat(F.lit(METHOD + "$"), s, F.lit("$"), hmac_sha256_hex(s, password)),
    )


def password_matches(stored: Column | str, candidate: Column | str) -> Column:
    """True when ``candidate`` verifies against the stored value.

    A stored value matches only in the form ``sha256$S$H`` with H equal to
    the HMAC of the candidate keyed by S; anything else, a null stored
    value or a null candidate matches nothing (false, never null).
    """
    parts = F.split(_col(stored), r"\$", 3)
    method = F.get(parts, 0)
    salt = F.split_part(_col(stored), F.lit("$"), F.lit(2))  # read several times, so cut without a pattern
    digest = F.get(parts, 2)
    ok = (
        (F.size(parts) == 3)
        & (method == F.lit(METHOD))
        & (digest == hmac_sha256_hex(salt, candidate))
    )
    return F.coalesce(ok, F.lit(False))


def valid_hash_format(stored: Column | str) -> Column:
    """True when a stored value can ever verify: ``sha256$`` + non-empty salt
    without ``$`` + ``$`` + 64 lower-case hex characters."""
    return F.coalesce(_col(stored).rlike(r"\Asha256\$[^$]+\$[0-9a-f]{64}\z"), F.lit(False))


def with_new_salt(df: DataFrame, name: str = "_salt") -> DataFrame:
    """Add a fresh random 16-character alphanumeric salt column per row.

    Salts are stored next to the hash and need to be distinct, not
    secret; Spark's ``randstr`` draws them inside the JVM.  The salt gets
    its own projection so that the hash expression, which reads it three
    times, sees one value.  Non-deterministic: write or checkpoint the
    result before using it twice.
    """
    return df.withColumn(name, F.randstr(F.lit(SALT_LENGTH)))
