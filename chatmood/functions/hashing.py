"""Hash expressions for pseudonymization, fingerprinting and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    md5,
    octet_length,
    sha2,
    substr,
    substring,
    unhex,
    when,
)

_DIGEST_BYTES = 28


def pseudonymize(name: Column | str) -> Column:
    """Return the hex SHA-224 digest of a user name.

    The hash is unsalted, so a guessed name can be confirmed. It pseudonymizes but does not anonymize.
    """
    return sha2(name, 224)


def pack_user_hash(column_name: str) -> Column:
    """Encode hex user hashes as binary, halving their shuffle size.

    Any other string gets a zero prefix that makes it longer than a digest, so the two can be told apart.
    """
    digest = col(column_name)
    fallback = concat(lit(bytes(_DIGEST_BYTES + 1)), digest.cast("binary"))
    # ``unhex`` returns null for non-hex characters, which avoids a much more expensive regex check.
    well_formed = (octet_length(digest) == 2 * _DIGEST_BYTES) & (
        lower(digest) == digest
    )
    return coalesce(when(well_formed, unhex(digest)), fallback)


def unpack_user_hash(column_name: str) -> Column:
    """Decode a column encoded by ``pack_user_hash`` back to the original strings."""
    fallback = substr(column_name, lit(_DIGEST_BYTES + 2)).cast("string")
    return when(
        length(column_name) == _DIGEST_BYTES, lower(F.hex(column_name))
    ).otherwise(fallback)


def fingerprint(*fields: Column | str) -> Column:
    """Return a 32-byte SHA-256 fingerprint of the given log line fields.

    Fields never contain the newline separator and SHA-256 has no known collisions, so distinct counts are exact.
    """
    return unhex(sha2(concat_ws("\n", *fields), 256))


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash a key to a deterministic value in [0, 1), using the first 32 bits of the MD5 of ``<seed>:<key>``."""
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
