"""Reading JSON text with Spark's VARIANT type.

Bodies and messages are parsed once with ``try_parse_json``; malformed text
gives NULL instead of failing the job. VARIANT keeps JSON types, so a job can
tell an absent key from an explicit null, a string from a number, and an object
from an array, which a fixed ``from_json`` struct cannot.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crashlake.schemas import RECORD_FIELDS


def parse(text) -> Column:
    """Parse text that holds exactly one JSON value into a VARIANT; anything else
    gives NULL. Of a repeated key the last value counts.

    The parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first of two array elements, the second being its own
    digest: only if nothing but the value stands before it is it found there.
    """
    text = F.col(text) if isinstance(text, str) else text
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = F.coalesce(F.try_variant_get(both, "$[1]", "string") == digest, F.lit(False))
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def json_type(v: Column, path: str = "$") -> Column:
    """The JSON type of the value at ``path``: ``OBJECT<...>``, ``ARRAY<...>``,
    ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` for an
    explicit null, or NULL when the key is absent or the text did not parse."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant") if path != "$" else v)


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("ARRAY"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the object holds ``key``, even with an explicit null value."""
    return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def is_text_or_number(v: Column, key: str) -> Column:
    t = json_type(v, f"$.{key}")
    return F.coalesce(
        (t == "STRING")
        | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | t.startswith("DECIMAL"),
        F.lit(False),
    )


def text_field(v: Column, key: str) -> Column:
    """A field as text: strings as they are, numbers as their JSON text, absent or
    null as NULL."""
    return F.try_variant_get(v, f"$.{key}", "string")


def canonical(v: Column) -> Column:
    """JSON text with keys in sorted order, so equal JSON values give equal text."""
    return F.to_json(v)


def record_columns(v: Column):
    """The 28 raw record fields of a parsed record object, as text columns."""
    return [text_field(v, name).alias(name) for name in RECORD_FIELDS]
