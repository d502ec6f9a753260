"""Letter ratings and their numeric scores.

Each metric family has its own four-step scale. A cell is upper-cased and
stripped of Unicode white space, then looked up in its family's scale;
anything else (other family's codes, ``N/A``, footnote stars, words, blanks,
nulls) scores 0, which means "unrated" and never reaches the fact table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetstar.functions.text import strip

# Technical compliance: compliant, largely, partially, non-compliant.
TC_SCALE = {"C": 4.0, "LC": 3.0, "PC": 2.0, "NC": 1.0}
# Effectiveness: high, substantial, moderate, low.
EFF_SCALE = {"HE": 4.0, "SE": 3.0, "ME": 2.0, "LE": 1.0}


@dataclass(frozen=True)
class Family:
    """A metric family: its type label, header rule and rating scale."""

    type: str
    scale: dict[str, float]


TC = Family("TC", TC_SCALE)
EFF = Family("EFF", EFF_SCALE)
FAMILIES = {"TC": TC, "EFF": EFF}


def _scale_map(scale: dict[str, float]) -> Column:
    pairs = []
    for code, score in scale.items():
        pairs += [F.lit(code), F.lit(score)]
    return F.create_map(*pairs)


def rating_score(col: Column, family: Family) -> Column:
    """Score of one rating cell under ``family``'s scale; 0.0 when unmapped."""
    scale = _scale_map(family.scale)
    # Most cells are already clean codes; only the others are stripped.
    exact = F.try_element_at(scale, col)
    cleaned = F.try_element_at(scale, F.upper(strip(col)))
    return F.coalesce(exact, cleaned, F.lit(0.0))
