"""Mergeable distinct counts with Theta sketches.

A daily state is a Theta sketch of the ids seen. States of any split of the
input merge (union) to the same estimate as one pass over it. With 2^18
nominal entries a sketch is exact up to 262,144 distinct values and has a
relative standard error of about 0.2% above that, so an estimate stays well
within 1% of the true count. Sketches ignore the empty string, so every id is
prefixed; the anonymous user '' then counts as one user.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LG_NOM_ENTRIES = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_key(c: Column | str) -> Column:
    """The sketch input for an id: '' stays a distinct value."""
    return F.concat(F.lit("u"), _col(c))


def sketch_ids(c: Column | str, lg: int = LG_NOM_ENTRIES) -> Column:
    """Aggregate: a mergeable state of the distinct ids in ``c``."""
    return F.theta_sketch_agg(id_key(c), lg)


def merge_states(c: Column | str, lg: int = LG_NOM_ENTRIES) -> Column:
    """Aggregate: union of stored states, still mergeable."""
    return F.theta_union_agg(_col(c), lg)


def estimate(state: Column) -> Column:
    """Distinct-count estimate of a state, as a whole number in a double."""
    return F.theta_sketch_estimate(state).cast("double")


def approx_distinct(c: Column | str, lg: int = LG_NOM_ENTRIES) -> Column:
    """Aggregate: the estimate of distinct ids in ``c``."""
    return estimate(sketch_ids(c, lg))


def merged_estimate(c: Column | str, lg: int = LG_NOM_ENTRIES) -> Column:
    """Aggregate: the estimate of the union of stored states."""
    return estimate(merge_states(c, lg))
