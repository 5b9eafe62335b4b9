"""Hand-sized landing rows with known answers. All content is made up for the tests."""

import datetime as dt

from crashlake.schemas import LANDING_SCHEMA, RECORD_FIELDS

PTC, FTC = "Passing Too Closely", "Following Too Closely"
LANDED = dt.datetime(2024, 4, 1, 6, 0, tzinfo=dt.timezone.utc)

GOLDEN = [
    dict(collision_id="1", crash_date="2024-03-03T00:00:00.000", crash_time="9:05", borough="BROOKLYN",
         on_street_name="ATLANTIC AVENUE", number_of_persons_injured="2", number_of_persons_killed="0",
         vehicle_type_code1="Sedan", vehicle_type_code2="Bike", contributing_factor_vehicle_1=PTC,
         contributing_factor_vehicle_2=PTC),
    dict(collision_id="2", crash_date="2024-03-03", crash_time="09:05", borough="BROOKLYN",
         on_street_name="ATLANTIC AVENUE", number_of_persons_injured="1", number_of_persons_killed="1",
         vehicle_type_code1="", vehicle_type_code2="Taxi", contributing_factor_vehicle_1=FTC),
    dict(collision_id="3", crash_date="2024-03-31", crash_time="23:59", borough="",
         number_of_persons_injured="3x", vehicle_type_code1="Sedan", contributing_factor_vehicle_2=PTC),
    dict(collision_id="4", crash_date="2024-02-29", crash_time="0:00", borough="QUEENS",
         on_street_name="MAIN STREET", number_of_persons_injured="x", number_of_persons_killed="0"),
    dict(collision_id="5", crash_date="2024-02-01", crash_time="17:30", borough="BRONX",
         on_street_name="GRAND CONCOURSE", number_of_persons_injured="4", number_of_persons_killed="0",
         vehicle_type_code1="Sedan", vehicle_type_code2="Sedan", contributing_factor_vehicle_1="Unspecified"),
    dict(collision_id="6", crash_date="2024-03-10", crash_time="", borough="QUEENS",
         on_street_name="MAIN STREET", number_of_persons_injured="7", number_of_persons_killed="0",
         vehicle_type_code1="Bus", contributing_factor_vehicle_1=FTC),
]
# The last landed row replays the first.
GOLDEN.append(dict(GOLDEN[0]))


def landing_rows(records, landed=LANDED, source_file="golden.csv"):
    rows = []
    for rec in records:
        rows.append(tuple(rec.get(f) for f in RECORD_FIELDS) + (source_file, landed))
    return rows


def golden_landing(spark):
    return spark.createDataFrame(landing_rows(GOLDEN), LANDING_SCHEMA)
