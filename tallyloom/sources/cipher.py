"""Decrypting the vendor's encrypted download links.

The vendor encrypts each part's URL with AES-128 in ECB mode and Base64-encodes it.
The key is the first 16 bytes of SHA-1 of SHA-1 of a seed (the lease code). Padding
is PKCS#7 or zero bytes; after decryption trailing bytes 0x00 to 0x20 are dropped,
which removes either padding.

Spark's ``aes_decrypt`` only accepts ECB with PKCS padding, so an encrypted, full
PKCS padding block is appended to every ciphertext: decrypting with PKCS then strips
exactly that block and leaves the original blocks, whatever their padding was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAILING_CONTROL = r"[\x00-\x20]+\z"


def derive_key(seed: str | Column) -> Column:
    """16-byte key: the first half of SHA-1(SHA-1(seed)), hashing raw digest bytes."""
    seed = F.lit(seed) if isinstance(seed, str) else seed
    inner = F.unhex(F.sha1(F.encode(seed, "UTF-8")))
    return F.unhex(F.substring(F.sha1(inner), 1, 32))


def decrypt(cipher_b64: str | Column, key: Column) -> Column:
    """Plain text of a Base64 AES-128-ECB value; null if it is not Base64 or whole blocks."""
    cipher_b64 = F.col(cipher_b64) if isinstance(cipher_b64, str) else cipher_b64
    raw = F.try_to_binary(cipher_b64, F.lit("base64"))
    whole_blocks = (F.length(raw) > 0) & (F.length(raw) % 16 == 0)
    pad_block = F.aes_encrypt(F.lit(b"").cast("binary"), key, F.lit("ECB"), F.lit("PKCS"))
    plain = F.try_aes_decrypt(F.concat(raw, pad_block), key, F.lit("ECB"), F.lit("PKCS"))
    text = F.regexp_replace(F.decode(plain, "UTF-8"), TRAILING_CONTROL, "")
    return F.when(whole_blocks, text)


def decrypt_column(df: DataFrame, column: str, seed: str, out: str = "plain") -> DataFrame:
    """Add ``out``: ``column`` decrypted with the key derived from ``seed``."""
    return df.withColumn(out, decrypt(column, derive_key(seed)))


def decrypt_manifests(manifests: DataFrame, seed: str, urls: str = "urls") -> DataFrame:
    """One row per manifest element, in order: ``part_index`` (from 0) and ``url``."""
    keys = [c for c in manifests.columns if c != urls]
    exploded = manifests.select(*keys, F.posexplode(urls).alias("part_index", "cipher"))
    return exploded.select(
        *keys, F.col("part_index").cast("int"), decrypt("cipher", derive_key(seed)).alias("url")
    )
