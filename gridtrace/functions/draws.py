"""Repeatable random draws as native column expressions.

A draw is keyed by (seed, tag, entity id) instead of by row position, so it
gives the same value whatever the partitioning, retry or executor, and two
engines can reproduce it. ``u(tag) = (h + 0.5) / 2**52`` where ``h`` is the
first 13 hex digits of ``md5("<seed>:<tag>:<id>")`` read as an integer; it
lies strictly inside (0, 1).

Gamma draws use exact constructions for shapes that are multiples of one
half: Gamma(n, 1) is a sum of n exponential terms ``-ln u`` and Gamma(1/2, 1)
is ``-ln u * cos(2 pi v)**2`` (Box-Muller), each term with its own tag.

The expressions are written as SQL text and parsed once by Spark, which is
much cheaper to build than the same tree assembled call by call from
Python; the result is the same native expression either way.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)

_SAFE_TAG = re.compile(r"^[A-Za-z0-9_:.\-]+$")


def _id_sql(id_col: str) -> str:
    return "`" + id_col.replace("`", "``") + "`"


def keyed_uniform_sql(id_col: str, tag: str, seed: int) -> str:
    """SQL text of the keyed draw for the id column named ``id_col``."""
    if not _SAFE_TAG.match(tag):
        raise ValueError(f"unsupported draw tag {tag!r}")
    key = f"concat('{int(seed)}:{tag}:', CAST({_id_sql(id_col)} AS STRING))"
    return f"((CAST(conv(substring(md5({key}), 1, 13), 16, 10) AS DOUBLE) + 0.5D) / {TWO_POW_52!r}D)"


def keyed_uniform(id_col: Column | str, tag: str, seed: int) -> Column:
    """Uniform draw in (0, 1) keyed by seed, tag and entity id."""
    if isinstance(id_col, str):
        return F.expr(keyed_uniform_sql(id_col, tag, seed))
    text = F.concat(F.lit(f"{seed}:{tag}:"), id_col.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def gamma_days_sql(id_col: str, shape: float, scale: float, seed: int, prefix: str) -> str:
    """SQL text of a Gamma(shape, scale) draw for shapes that are multiples of 1/2.

    Terms are tagged ``<prefix>:1`` .. ``<prefix>:n`` for the whole part and
    ``<prefix>:h`` / ``<prefix>:c`` for the half part.
    """
    whole = int(math.floor(shape))
    has_half = abs(shape - whole - 0.5) < 1e-12
    if not (abs(shape - whole) < 1e-12 or has_half) or shape <= 0:
        raise ValueError(f"shape must be a positive multiple of 1/2, got {shape}")
    terms = [f"(-ln({keyed_uniform_sql(id_col, f'{prefix}:{j}', seed)}))" for j in range(1, whole + 1)]
    if has_half:
        c = f"cos({2 * math.pi!r}D * {keyed_uniform_sql(id_col, f'{prefix}:c', seed)})"
        terms.append(f"((-ln({keyed_uniform_sql(id_col, f'{prefix}:h', seed)})) * ({c} * {c}))")
    total = terms[0]
    for t in terms[1:]:
        total = f"({total} + {t})"
    return f"({float(scale)!r}D * {total})"


def gamma_days(id_col: str, shape: float, scale: float, seed: int, prefix: str) -> Column:
    """Gamma(shape, scale) draw in days, keyed by the id column ``id_col``."""
    return F.expr(gamma_days_sql(id_col, shape, scale, seed, prefix))


# Outcome model of the outbreak: share of cases that die, and the Gamma
# (shape, scale) of the days to death and to recovery.
DEATH_SHARE = 0.05
DEATH_GAMMA = (18.0, 1.0)
RECOVERY_GAMMA = (21.5, 1.2)
