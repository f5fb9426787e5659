"""Blank and type normalisation shared by every extract and load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def blank_to_null_col(col: Column | str) -> Column:
    """NULL where the text is exactly ''; no trimming, other values unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def blank_to_null(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Turn '' into NULL in every string column except those in ``keep``.

    Snapshots write '' for missing values, even in numeric columns; this is the one
    projection that makes them real NULLs. It is a single narrow ``select``.
    """
    keep = set(keep)
    cols = []
    for field in df.schema.fields:
        if field.name not in keep and isinstance(field.dataType, StringType):
            cols.append(blank_to_null_col(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def project(df: DataFrame, columns: Sequence[tuple[str, str | Column]], keep: Iterable[str] = ()) -> DataFrame:
    """Select ``(output_name, source)`` pairs, blank-to-null on all outputs outside ``keep``."""
    keep = set(keep)
    out = []
    for name, src in columns:
        c = F.col(src) if isinstance(src, str) else src
        out.append((c if name in keep else blank_to_null_col(c)).alias(name))
    return df.select(*out)


class ConformError(ValueError):
    """An extract does not fit the served table it is loaded into."""


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], keep_blank: Iterable[str] = ()) -> DataFrame:
    """Match columns by name into ``schema`` (a list of ``(name, spark_type)``).

    Missing columns become NULL; a column the served table lacks raises ``ConformError``.
    Blank text becomes NULL outside ``keep_blank`` before the cast, and casts are ANSI
    (``try`` is never used), so a key that is not a whole number fails the job instead of
    turning into NULL.
    """
    names = {n for n, _ in schema}
    unknown = [c for c in df.columns if c not in names]
    if unknown:
        raise ConformError(f"columns not in the served table: {unknown}")
    keep_blank = set(keep_blank)
    out = []
    for name, dtype in schema:
        if name in df.columns:
            c = F.col(name) if name in keep_blank else blank_to_null_col(name)
            if dtype == "bigint":
                # Digits that do not fit are refused as well, whatever the session's cast mode.
                fits = c.cast("string").rlike(r"\A[0-9]+\z") & c.try_cast("bigint").isNotNull()
                c = F.when(fits | c.isNull(), c).otherwise(
                    F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), c.cast("string")))
                )
            out.append(c.cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)
