"""Readable output aliases for abbreviated source column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_COLUMNS = {
    "make": "veh_make_id",
    "body_style": "veh_body_styl_id",
    "color": "veh_color_id",
    "factor_1": "contrib_factr_1_id",
    "factor_2": "contrib_factr_2_id",
    "scale_1": "veh_dmag_scl_1_id",
    "scale_2": "veh_dmag_scl_2_id",
    "gender": "prsn_gndr_id",
    "ethnicity": "prsn_ethnicity_id",
    "license_type": "drvr_lic_type_id",
    "license_class": "drvr_lic_cls_id",
    "zip": "drvr_zip",
}


def plain(name: str) -> Column:
    """Return the source column mapped to ``name``, aliased to that name."""
    return F.col(SOURCE_COLUMNS[name]).alias(name)


def plate_state() -> Column:
    """Return the unit's license plate state, aliased as ``state``."""
    return F.col("veh_lic_state_id").alias("state")


def license_state() -> Column:
    """Return the person's driver license state, aliased as ``state``."""
    return F.col("drvr_lic_state_id").alias("state")
