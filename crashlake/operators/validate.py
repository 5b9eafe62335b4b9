"""The intake service's strict record validator, applied to whole tables.

Each record gets the first rule it breaks, in this order: not an object; a
missing key (explicit null counts as present); a crash date that is not text
starting ``yyyy-MM-ddT``; a crash time not shaped ``H:mm``; a count with no
leading integer; persons injured differing from the three categories' sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlake.functions import injuries_agree
from crashlake.functions.timestamps import TIME_SHAPE
from crashlake.sources.json_records import has_key, is_object, json_type, text_field

# Counts in the order the validator checks them: persons, pedestrians, cyclist,
# motorist; injured before killed.
CHECKED_COUNTS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]
# Keys the strict validator requires, in the order it checks them.
REQUIRED_KEYS = (
    ["crash_date", "crash_time", "borough", "on_street_name", "off_street_name", "cross_street_name"]
    + CHECKED_COUNTS
    + [
        "contributing_factor_vehicle_1",
        "contributing_factor_vehicle_2",
        "contributing_factor_vehicle_3",
        "collision_id",
        "vehicle_type_code1",
        "vehicle_type_code2",
        "vehicle_type_code_3",
    ]
)
STRICT_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}T"
NUMERIC_PREFIX = r"^\s*[+-]?[0-9]"
NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _is_number(rec: Column, key: str) -> Column:
    t = json_type(rec, f"$.{key}")
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def _is_string(rec: Column, key: str) -> Column:
    return F.coalesce(json_type(rec, f"$.{key}") == "STRING", F.lit(False))


def _numeric(rec: Column, key: str) -> Column:
    return _is_number(rec, key) | (
        _is_string(rec, key) & F.coalesce(text_field(rec, key).rlike(NUMERIC_PREFIX), F.lit(False))
    )


def strict_reason(rec: Column) -> Column:
    """First broken rule of a parsed record (VARIANT), or ``'valid'``."""
    rule = F.when(~is_object(rec), F.lit("not_an_object"))
    for key in REQUIRED_KEYS:
        rule = rule.when(~has_key(rec, key), F.lit(f"missing:{key}"))
    date_text = text_field(rec, "crash_date")
    rule = rule.when(
        ~(_is_string(rec, "crash_date") & F.coalesce(date_text.rlike(STRICT_DATE_SHAPE), F.lit(False))),
        F.lit("bad_date"),
    )
    rule = rule.when(
        ~F.coalesce(text_field(rec, "crash_time").rlike(TIME_SHAPE), F.lit(False)), F.lit("bad_time")
    )
    for key in CHECKED_COUNTS:
        rule = rule.when(~_numeric(rec, key), F.lit(f"not_numeric:{key}"))
    parts = [text_field(rec, f"number_of_{who}_injured") for who in ("pedestrians", "cyclist", "motorist")]
    agree = injuries_agree(text_field(rec, "number_of_persons_injured"), parts)
    rule = rule.when(~agree, F.lit("injury_mismatch"))
    return rule.otherwise(F.lit("valid"))
