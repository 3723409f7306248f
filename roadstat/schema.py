"""Column names of the source tables and the modelling panel.

The values below are the published column names of the monthly indicator
tables; every job refers to them through these constants.
"""

from __future__ import annotations

KEY = ("district_id", "date")
PERIOD = "yr_mth"

# Accidents by severity and by collision type (collision_counts), in table order.
SEVERITY = ("soa_fatal", "soa_serious", "soa_slight")
COLLISION_TYPE = ("vct_vehicle", "vct_pds", "vct_obj", "vct_noncol")
COLLISION_MEASURES = SEVERITY + COLLISION_TYPE

# Casualties by road-user role and total accidents (casualty_counts).
CASUALTY_MEASURES = ("pds", "psg", "dri", "t_tfc_acc")

# Driving-offence points (offence_points).
OFFENCE_MEASURES = (
    "no_issue_warn_8_14pt",
    "no_issue_since_1984",
    "no_summon_15pt_more",
    "no_summon_since_1984",
    "no_dri_incur_pt_5yr",
)
RUNNING_TOTALS = ("no_issue_since_1984", "no_summon_since_1984")

# Licence holders (licence_holders): holder type code and its measures.
HOLDER_CODE = "dri_license_holder_type_code"
HOLDER_TYPES = ("1", "2", "3", "4")
LICENCE_MEASURES = ("no_valid_lic", "no_nover_3yr_exp_lic", "no_over_3yr_exp_lic")
EXPIRED_LICENCES = "exp_lic"

# Probationary licences (probation_licences).
CLASS_CODE = "vehicle_class_code"
PAIR_CODE = "code"
PROBATION_MEASURES = ("no_probat_new_issue", "no_probat_endorse")
# The vehicle class pairs that the probation table publishes.
CLASS_PAIRS = (("1", "1"), ("2", "3"), ("27", "2"), ("34", "22"))

# Vehicle registrations (vehicle_registrations).
VEHICLE_COUNT = "no_vehicle"
VEHICLE_CLASSES = ("1", "2", "3", "9", "11", "12", "13", "14", "27", "37", "38", "98", "99")

# The rate and its operands.
RATE = "accident_rate"
NUMERATOR = "vct_vehicle"
DENOMINATOR = "no_issue_warn_8_14pt"


def pivoted_licence_columns(types=HOLDER_TYPES, measures=LICENCE_MEASURES):
    """Names of the pivoted licence columns, grouped by measure then type."""
    return tuple(f"{m}_type{t}" for m in measures for t in types)


LEARNER_MEASURES = (
    "no_valid_learner",
    "no_valid_full_lic",
    "no_exp_learner",
    "no_exp_nover_3yr",
    "no_exp_over_3yr",
)

# Holder-type columns as the panel carries them: type 4 has no expiry split.
PANEL_LICENCE_COLUMNS = (
    tuple(f"no_valid_lic_type{t}" for t in HOLDER_TYPES)
    + tuple(f"no_nover_3yr_exp_lic_type{t}" for t in HOLDER_TYPES[:3])
    + tuple(f"no_over_3yr_exp_lic_type{t}" for t in HOLDER_TYPES[:3])
)

# The 31 measures of the modelling panel, in declared order.
PANEL_MEASURES = (
    CASUALTY_MEASURES
    + COLLISION_MEASURES
    + OFFENCE_MEASURES
    + PANEL_LICENCE_COLUMNS
    + LEARNER_MEASURES
)

# Declared column order of the modelling panel (36 columns).
PANEL_COLUMNS = (
    ("district_id",)
    + CASUALTY_MEASURES
    + ("date_str",)
    + COLLISION_MEASURES
    + OFFENCE_MEASURES
    + PANEL_LICENCE_COLUMNS
    + (CLASS_CODE, PAIR_CODE)
    + LEARNER_MEASURES
    + (RATE,)
)

# The seven counts used by the clustering and linear-regression jobs.
SEVEN_COUNTS = CASUALTY_MEASURES + SEVERITY

# Panel columns that all rows of a district and date repeat.
DISTRICT_COLUMNS = tuple(c for c in PANEL_MEASURES if c not in LEARNER_MEASURES) + (RATE,)

# Source tables keyed by district and month.
MONTHLY_SOURCES = (
    "collision_counts",
    "casualty_counts",
    "offence_points",
    "licence_holders",
    "probation_licences",
    "vehicle_registrations",
)
RATE_SOURCES = MONTHLY_SOURCES[:5]
PANEL = "indicator_panel"

# The publication calendar: January 2013 to January 2025.
CALENDAR_START = "2013-01-01"
CALENDAR_END = "2025-01-01"
