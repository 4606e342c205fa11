"""Image-list ("manifest") parsing: lines meant as '<split>/<image id>'.

Two readers exist because the curation tools read lists two ways: a strict
parser that validates the split and extracts the hex id, and a lenient one
that takes the second part of any line with exactly one slash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxset.functions.columns import EDGE_SPACE, strip_space
from boxset.functions.vocab import MANIFEST_SPLITS

# split word, a slash, then the longest run of hex digits (possibly empty)
MANIFEST_PATTERN = r"^(" + "|".join(MANIFEST_SPLITS) + r")/([0-9a-fA-F]*)"


def read_manifest_lines(spark, path: str) -> DataFrame:
    """Read plain image-list files into (list_name, line_no, line).

    ``line_no`` is the 1-based position within the file, taken from the
    file's own row order within each split of the text scan."""
    from pyspark.sql import Window
    raw = (spark.read.text(path)
           .withColumn("list_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
           .withColumn("_pos", F.monotonically_increasing_id()))
    w = Window.partitionBy("list_name").orderBy("_pos")
    return raw.select("list_name", F.row_number().over(w).cast("bigint").alias("line_no"),
                      F.col("value").alias("line"))


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Strict parse. Adds clean, valid, split and image_id; invalid lines
    (blank ones included) get null split and image_id."""
    clean = F.replace(strip_space("line"), F.lit(".jpg"), F.lit(""))
    valid = clean.rlike(MANIFEST_PATTERN)
    return (lines.withColumn("clean", clean)
            .withColumn("valid", valid)
            .withColumn("split", F.when(valid, F.regexp_extract("clean", MANIFEST_PATTERN, 1)))
            .withColumn("image_id", F.when(valid, F.regexp_extract("clean", MANIFEST_PATTERN, 2))))


def first_invalid_line(parsed: DataFrame):
    """The first invalid line by (list_name, line_no), or None. Only one
    row reaches the driver."""
    row = (parsed.filter(~F.col("valid"))
           .agg(F.min(F.struct("list_name", "line_no", "line")).alias("first"))
           .collect()[0]["first"])
    return row


def require_valid(parsed: DataFrame) -> DataFrame:
    """Fail naming the first invalid line's list, number and text."""
    bad = first_invalid_line(parsed)
    if bad is not None:
        raise ValueError(f"invalid image-list line {bad['list_name']}:{bad['line_no']}: "
                         f"{bad['line']!r}")
    return parsed


def manifest_ids(lines: DataFrame) -> DataFrame:
    """Lenient ids: the second part of stripped lines with exactly two
    '/'-separated parts, as is (may be empty, keep '.jpg' or upper case)."""
    parts = F.split(F.regexp_replace("line", EDGE_SPACE, ""), "/", -1)
    return (lines.select(parts.alias("parts"))
            .filter(F.size("parts") == 2)
            .select(F.get("parts", 1).alias("image_id"))
            .distinct())


def manifest_entries(parsed: DataFrame) -> DataFrame:
    """Distinct (list_name, line) of valid lines with a non-empty id."""
    return (parsed.filter(F.col("valid") & (F.col("image_id") != ""))
            .select("list_name", "split", "image_id").distinct()
            .select("list_name", F.concat_ws("/", "split", "image_id").alias("line")))
