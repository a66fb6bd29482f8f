"""Business rules shared by the analyses, such as the definitions of "licensed" and "insured"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashworks.functions.labels import any_above, any_contains, any_of, is_missing

FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id")
DAMAGE_COLUMNS = ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")

# Categorical values from the collision records that the analyses depend on.
LICENSE_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
INVALID_LICENSE_CLASSES = ("UNLICENSED", "UNKNOWN")
INSURANCE_PROOFS = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")
UNRATED_DAMAGE = ("NA", "NO DAMAGE", "INVALID VALUE")
TWO_WHEELERS = ("MOTORCYCLE", "POLICE MOTORCYCLE")

# Keywords used to classify free-text charges by offense category.
CHARGE_KEYWORDS = {
    "speeding": ("SPEED",),
    "alcohol": ("DWI", "INTOX", "ALCOHOL"),
    "insurance": ("INSURANCE",),
    "license": ("LICENSE",),
    "hit_and_run": ("SCENE",),
}

MAX_VALID_AGE = 120


def is_motor_vehicle() -> Column:
    """The unit's kind mentions a motor vehicle, as towed and "NON-MOTOR" vehicles also do."""
    return any_contains(["unit_desc_id"], "MOTOR VEHICLE")


def two_wheeler() -> Column:
    """Check whether the unit is a motorcycle."""
    return F.col("veh_body_styl_id").isin(*TWO_WHEELERS)


def hit_and_run() -> Column:
    """Check whether the unit is flagged as a hit-and-run."""
    return F.col("veh_hnr_fl") == "Y"


def alcohol_factor() -> Column:
    """Check whether alcohol is one of the unit's contributing factors."""
    return any_contains(FACTOR_COLUMNS, "ALCOHOL")


def speed_factor() -> Column:
    """Check whether speed is one of the unit's contributing factors."""
    return any_contains(FACTOR_COLUMNS, "SPEED")


def insured() -> Column:
    """Check whether the unit has liability insurance."""
    return F.col("fin_resp_type_id").isin(*INSURANCE_PROOFS)


def damage_level(column: str) -> Column:
    """Parse "NO DAMAGE" as 0, "DAMAGED n ..." as n and anything else as null. Uses a double to avoid overflow."""
    label = F.col(column)
    has_level = (label >= "DAMAGED 0") & (label < "DAMAGED :")
    # Fast path: nearly all levels are a single digit, which parses several times faster without a regex.
    is_single_digit = ~F.substring(label, 10, 1).between("0", "9")
    return (
        F.when(has_level & is_single_digit, F.substring(label, 9, 1).cast("int"))
        .when(has_level, F.regexp_extract(label, "[0-9]+", 0).cast("double"))
        .when(label == "NO DAMAGE", 0)
    )


def severe_as_text(threshold: int = 4) -> Column:
    """Check whether a damage label sorts after "DAMAGED <threshold>". Matches "UNKNOWN" but not "DAMAGED 10"."""
    return any_above(DAMAGE_COLUMNS, f"DAMAGED {threshold}", UNRATED_DAMAGE)


def severe_as_number(threshold: int = 4) -> Column:
    """Check whether a parsed damage level exceeds ``threshold``."""
    return any_of(damage_level(column) > threshold for column in DAMAGE_COLUMNS)


def fatal() -> Column:
    """Check whether the unit or person row records a death."""
    return F.col("death_cnt") > 0


def casualty() -> Column:
    """Check whether the person was injured or killed."""
    return (F.col("tot_injry_cnt") > 0) | fatal()


def casualty_count() -> Column:
    """Add the person's injury and death counts, treating null as 0."""
    return F.zeroifnull("tot_injry_cnt").cast("long") + F.zeroifnull("death_cnt")


def male() -> Column:
    """Check whether the person is recorded as male."""
    return F.col("prsn_gndr_id") == "MALE"


def female() -> Column:
    """Check whether the person is recorded as female. A null gender matches neither this nor its negation."""
    return F.col("prsn_gndr_id") == "FEMALE"


def plausible_age() -> Column:
    """Return the person's age, or null for out-of-range values such as the sentinels -1 and 999."""
    return F.when(F.col("prsn_age").between(0, MAX_VALID_AGE), F.col("prsn_age"))


def airbag_deployed() -> Column:
    """Check whether any of the person's airbags deployed."""
    return F.col("prsn_airbag_id").startswith("DEPLOYED")


def airbag_undeployed() -> Column:
    """Check whether the person's airbag is explicitly recorded as not deployed."""
    return F.col("prsn_airbag_id") == "NOT DEPLOYED"


def licensed() -> Column:
    """Check whether the person has a standard or commercial driver license."""
    return F.col("drvr_lic_type_id").isin(*LICENSE_TYPES)


def validly_licensed() -> Column:
    """Check whether the person is licensed and has a non-null, valid license class."""
    return licensed() & ~F.col("drvr_lic_cls_id").isin(*INVALID_LICENSE_CLASSES)


def is_speeding_charge() -> Column:
    """Check whether the raw charge text contains a speeding keyword."""
    return any_contains(["charge"], *CHARGE_KEYWORDS["speeding"])


def no_property_damage() -> Column:
    """Check whether the damages row lists no damaged property. Never returns null."""
    return is_missing("damaged_property", ["NONE"])
