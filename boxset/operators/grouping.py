"""Sequential per-group steps without per-group overhead.

``applyInPandas`` builds one pandas frame per group, which dominates when
groups are tiny and numerous (one group per image). ``scan_groups`` instead
hash-partitions rows by the group keys, sorts each partition by keys and
order columns, and walks every partition once in ``mapInPandas``: a group
is handed to the Python step as a list of tuples when its last row has been
seen. Memory is bounded by the largest group, never by a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 4096


def scan_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                columns: Sequence[str], step: Callable[[tuple, list[tuple]], Iterable[tuple]],
                schema: StructType, partitions: int | None = None) -> DataFrame:
    """Run ``step(key, rows)`` on every group of ``keys``.

    ``rows`` are tuples of ``columns`` sorted by ``order``; ``step`` yields
    output tuples matching ``schema``."""
    keys, columns = list(keys), list(columns)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = (df.select(*keys, *columns).repartition(n, *keys)
                .sortWithinPartitions(*keys, *order))
    names = [f.name for f in schema.fields]
    nk = len(keys)

    def run(batches):
        out: list[tuple] = []
        current, rows = None, []

        def flush():
            out.extend(step(current, rows))

        for pdf in batches:
            for rec in zip(*[pdf[c].tolist() for c in keys + columns]):
                key = rec[:nk]
                if rows and key != current:
                    flush()
                    rows = []
                current = key
                rows.append(rec[nk:])
            if len(out) >= OUTPUT_BATCH_ROWS:
                yield pd.DataFrame(out, columns=names)
                out = []
        if rows:
            flush()
        if out:
            yield pd.DataFrame(out, columns=names)

    return prepared.mapInPandas(run, schema)
