"""Authenticated encryption of text columns with AES-GCM."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    lit,
    translate,
    try_aes_decrypt,
    try_to_binary,
)

from tallyhouse.functions import ColumnLike


def secret_key(spark: SparkSession, key: bytes) -> Column:
    """Return the key as a scalar subquery, since a literal would leak into query plans and event logs."""
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    return spark.sql("SELECT * FROM VALUES (:key)", args={"key": key}).scalar()


def encrypt(plaintext: ColumnLike, key: Column) -> Column:
    """Encrypt text to a Base64 token. The output is non-deterministic; null input returns null."""
    return translate(base64(aes_encrypt(plaintext, key, lit("GCM"))), "\r\n", "")


def decrypt(token: ColumnLike, key: Column) -> Column:
    """Decrypt a Base64 token, returning null if the key is wrong or the token was tampered with."""
    return try_aes_decrypt(try_to_binary(token, lit("base64")), key, lit("GCM")).cast(
        "string"
    )
