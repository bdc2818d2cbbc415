"""Hash-based row splits and bounded, reproducible samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """The fixed quarter of documents whose labels no model may learn from (a null id is in it)."""
    rest = F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4))
    return F.coalesce(rest == 2, F.lit(True))


def unit(column: Column, seed: str) -> Column:
    """A number in [0, 1) that depends on the value and the seed alone."""
    digest = F.xxhash64(F.lit(seed), column.cast("string"))
    return F.pmod(digest, F.lit(1 << 52)) / F.lit(float(1 << 52))


def sample_per_class(rows: DataFrame, label: str, key: str, rows_per_class: int) -> DataFrame:
    """About ``rows_per_class`` rows of each label value (all of a rarer one), chosen by key hash.

    The label values are an inventory (languages, yes/no), so their counts fit the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for value, n in counts.items()
                           for x in (value, min(1.0, rows_per_class / n))])
    return rows.filter(F.col(label).isNotNull() & (unit(F.col(key), "sample") < share[F.col(label)]))
