"""Reproducible hash-based assignment of users to splits and folds.

A user's bucket depends only on the user id and a salt, never on
partitioning, run or row order, so a split is stable across reruns and
identical in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salts: the train/test split and the cross-validation folds.
SPLIT_SALT = "10"
FOLD_SALT = "cv"
TRAIN_FRACTION = 0.8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash32(salt: str, key: str | Column) -> Column:
    """First 8 hex digits of md5('<salt>:' || key) as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction_below(key: str | Column, fraction: float, salt: str = SPLIT_SALT) -> Column:
    """True when the key's 32-bit hash is below ``fraction * 2^32``."""
    return hash32(salt, key) < F.lit(float(fraction) * 4294967296.0)


def split_of(key: str | Column = "user_id", fraction: float = TRAIN_FRACTION, salt: str = SPLIT_SALT) -> Column:
    """'train' or 'test' for a user id."""
    return F.when(hash_fraction_below(key, fraction, salt), F.lit("train")).otherwise(F.lit("test"))


def hash_mod(key: str | Column, n: int, salt: str = FOLD_SALT) -> Column:
    """The key's 32-bit hash modulo ``n``: a fold number in 0..n-1."""
    return F.pmod(hash32(salt, key), F.lit(n)).cast("int")
