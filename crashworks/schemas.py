"""Schemas and join keys for the collision tables.

There is no crash table: a crash is identified by a shared ``crash_id``. Keys are not unique and all
columns are nullable. Apart from ``crash_id``, columns ending in ``_id`` hold string labels.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CRASH_KEY = ["crash_id"]
UNIT_KEY = ["crash_id", "unit_nbr"]

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "units": _schema(
        crash_id=_LONG,
        unit_nbr=_INT,
        unit_desc_id=_TEXT,
        veh_make_id=_TEXT,
        veh_body_styl_id=_TEXT,
        veh_color_id=_TEXT,
        veh_lic_state_id=_TEXT,
        veh_hnr_fl=_TEXT,
        contrib_factr_1_id=_TEXT,
        contrib_factr_2_id=_TEXT,
        veh_dmag_scl_1_id=_TEXT,
        veh_dmag_scl_2_id=_TEXT,
        fin_resp_type_id=_TEXT,
        death_cnt=_INT,
        vin=_TEXT,
        crash_ts=_TIME,
        received_ts=_TIME,
    ),
    "primary_person": _schema(
        crash_id=_LONG,
        unit_nbr=_INT,
        prsn_gndr_id=_TEXT,
        prsn_ethnicity_id=_TEXT,
        prsn_airbag_id=_TEXT,
        drvr_lic_type_id=_TEXT,
        drvr_lic_cls_id=_TEXT,
        drvr_lic_state_id=_TEXT,
        drvr_zip=_TEXT,
        death_cnt=_INT,
        tot_injry_cnt=_INT,
        prsn_age=_INT,
        received_ts=_TIME,
    ),
    "charges": _schema(crash_id=_LONG, unit_nbr=_INT, charge=_TEXT, received_ts=_TIME),
    "damages": _schema(crash_id=_LONG, damaged_property=_TEXT, received_ts=_TIME),
    "restrictions": _schema(
        crash_id=_LONG, unit_nbr=_INT, drvr_lic_restric_id=_TEXT, received_ts=_TIME
    ),
    "endorsements": _schema(
        crash_id=_LONG, unit_nbr=_INT, drvr_lic_endors_id=_TEXT, received_ts=_TIME
    ),
    "extract_lines": _schema(file_name=_TEXT, line_nbr=_LONG, line_text=_TEXT),
}

# Tables delivered as CSV extracts and read by the ten analyses.
MAIN_TABLES = ("units", "primary_person", "charges", "damages")

# Columns present in the stored tables but not in the CSV extracts.
_STORED_ONLY_COLUMNS = ("vin", "crash_ts", "prsn_age", "received_ts")


def get_extract_schema(table: str) -> StructType:
    """Return the required schema for a CSV extract of ``table``."""
    return StructType(
        [field for field in SCHEMAS[table] if field.name not in _STORED_ONLY_COLUMNS]
    )
