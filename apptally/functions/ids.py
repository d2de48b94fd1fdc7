"""Ids and seeded pseudo-random values that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_uuid() -> Column:
    """A new random UUID string."""
    return F.expr("uuid()")


def seeded_int(seed: int, row: Column, salt: str) -> Column:
    """A non-negative pseudo-random integer from (seed, row number, salt).

    It is a hash of the three, so a row gets the same value at any
    partitioning and on any retry.
    """
    return F.abs(F.xxhash64(F.lit(seed), row, F.lit(salt)) % F.lit(2_147_483_647))


def seeded_profile(seed: int, row: Column, salt: str, fields: list[str], rows: list[tuple]) -> Column:
    """Draw one of ``rows`` as a struct of ``fields``; each row begins with its weight."""
    draw = seeded_int(seed, row, salt) % F.lit(sum(weight for weight, *_ in rows))
    picked, below = F, 0
    for weight, *values in rows:
        below += weight
        picked = picked.when(draw < below, F.struct(*(F.lit(v).alias(f) for f, v in zip(fields, values, strict=True))))
    return picked


def seeded_uuid(seed: int, row: Column, salt: str) -> Column:
    """A version-4 formatted UUID, distinct per row: the last 12 hex digits
    are the row number, the rest a seeded hash."""
    h = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), row, F.lit(salt))), 16, "0"))
    tail = F.lower(F.lpad(F.hex(row), 12, "0"))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (seeded_int(seed, row, salt + "v") % 4 + 1).cast("int"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 13, 3)),
        F.concat(variant, F.substring(h, 16, 1), F.lit("00")),
        tail,
    )
