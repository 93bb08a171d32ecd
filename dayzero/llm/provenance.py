"""Digests of a corpus build's dependencies, used as cache keys for its stored results."""

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame

from dayzero.llm import recipe

# Number of hex digits kept from the SHA-256 digest.
DIGEST_LENGTH = 32


def digest(*parts: object) -> str:
    """Return a truncated SHA-256 digest of the `repr` of the given values."""
    return sha256(repr(parts).encode()).hexdigest()[:DIGEST_LENGTH]


def files_digest(table: DataFrame) -> str:
    """Return a digest of a table's schema and its file paths, sizes and modification times."""
    metadata_columns = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    file_hashes = table.selectExpr(f"xxhash64({metadata_columns}) AS entry").distinct()
    return digest(
        table.schema.json(),
        *file_hashes.selectExpr("count(*)", "bit_xor(entry)").first(),
    )


def recipe_digest() -> str:
    """Return a digest of the recipe settings and the operator source code, which holds the defaults."""
    settings = {name: value for name, value in vars(recipe).items() if name.isupper()}
    modules = (
        file for file in files(__package__).iterdir() if file.name.endswith(".py")
    )
    return digest(settings, sorted((file.name, file.read_bytes()) for file in modules))
