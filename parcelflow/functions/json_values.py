"""JSON value helpers over Spark's VARIANT type: falsiness and text of fetched values.

Fact pages come from a JSON API whose values can be any JSON type. The loader treats
"falsy" values as missing: "" (empty string), 0, 0.0, false, [] and {} and null. The
look-alikes "0", " " and "false" (strings) are real values. VARIANT keeps the JSON type,
so the rule is a plain column expression, evaluated JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _v(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def variant_type(value: Column | str) -> Column:
    return F.schema_of_variant(_v(value))


def is_falsy(value: Column | str) -> Column:
    """True for a missing key, JSON null, "", 0, 0.0, false, [] and {}."""
    v = _v(value)
    t = variant_type(v)
    return (
        v.isNull()
        | F.is_variant_null(v)
        | (t == "VOID")
        | F.to_json(v).isin('""', "false", "[]", "{}")
        | (t.rlike(NUMERIC_TYPES) & (F.try_variant_get(v, "$", "double") == 0))
    )


def value_text(value: Column | str) -> Column:
    """A value as text: strings unquoted and unchanged, numbers in decimal, lists as JSON."""
    v = _v(value)
    t = variant_type(v)
    # A number with an exponent is held as a double; without a fraction it is a whole number.
    double = F.when(t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double"))
    whole = F.when(double == F.rint(double), double.try_cast("decimal(38,0)").cast("string"))
    return F.when(t.startswith("ARRAY") | t.startswith("OBJECT"), F.to_json(v)).otherwise(
        F.coalesce(whole, F.try_variant_get(v, "$", "string"))
    )


def field(obj: Column | str, key: str) -> Column:
    """The value of ``key`` in a JSON object, as VARIANT (NULL when absent)."""
    return F.try_variant_get(_v(obj), f"$['{key}']", "variant")


def normalised(obj: Column | str, key: str, dtype: str = "string") -> Column:
    """``key``'s value with falsy values turned into NULL, as ``dtype`` (string or bigint).

    A value that is not falsy and no whole number that fits fails the job where one is needed.
    """
    v = field(obj, key)
    typed = value_text(v)
    if dtype == "bigint":
        number = F.when(typed.rlike(r"\A-?[0-9]+\z"), typed.try_cast("bigint"))
        refused = F.raise_error(F.concat(F.lit(f"{key} is not a whole number: "), typed))
        typed = F.when(number.isNotNull(), number).otherwise(refused.cast("bigint"))
    return F.when(is_falsy(v), F.lit(None).cast(dtype)).otherwise(typed)


def object_keys(obj: Column | str) -> Column:
    """Sorted keys of a JSON object."""
    return F.sort_array(F.map_keys(F.try_variant_get(_v(obj), "$", "map<string,variant>")))
