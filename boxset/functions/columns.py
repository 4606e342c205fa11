"""Column expressions shared by the operators. All are built-in Spark
functions, so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space (Python's str.isspace set), written so
# that both Java and RE2 regular expressions accept the class.
WHITE_SPACE = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
EDGE_SPACE = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), EDGE_SPACE, "")


def seeded_hash(seed, *cols) -> Column:
    """Repeatable pseudo-random sort key: md5 of 'seed:col1:col2...'.

    It depends only on the values, never on partitioning or row order, so a
    sample ranked by it is the same on any cluster size.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[col(c) for c in cols]))


def sha256_hex(c) -> Column:
    return F.sha2(col(c), 256)


def file_stem(c) -> Column:
    """File name without its last extension; leading dots are kept."""
    return F.regexp_replace(col(c), r"^([.]*[^.].*)[.][^.]*$", "$1")


def iou(ax0, ax1, ay0, ay1, bx0, bx1, by0, by1) -> Column:
    """Intersection over union of two corner boxes; widths clip at 0 and an
    empty union gives 0."""
    ax0, ax1, ay0, ay1 = map(col, (ax0, ax1, ay0, ay1))
    bx0, bx1, by0, by1 = map(col, (bx0, bx1, by0, by1))
    iw = F.greatest(F.lit(0.0), F.least(ax1, bx1) - F.greatest(ax0, bx0))
    ih = F.greatest(F.lit(0.0), F.least(ay1, by1) - F.greatest(ay0, by0))
    inter = iw * ih
    area_a = F.greatest(F.lit(0.0), ax1 - ax0) * F.greatest(F.lit(0.0), ay1 - ay0)
    area_b = F.greatest(F.lit(0.0), bx1 - bx0) * F.greatest(F.lit(0.0), by1 - by0)
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def literal_map(mapping: dict) -> Column:
    """A map literal built from a small Python dictionary."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)
