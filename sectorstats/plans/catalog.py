"""Built-in dataset definitions. Cube codes and dimension codes follow the statistics service."""

from sectorstats.codes import (
    BUSINESS_CUBES,
    CONSTRUCTION,
    DETAILED_SECTORS,
    DIVISIONS,
    SIZE_CLASS_CUBES,
    WIDE_SECTORS,
)
from sectorstats.operators.slicing import Slice
from sectorstats.plans.dataset import Breakdown, Dataset
from sectorstats.plans.measures import (
    THOUSANDS_TO_MILLIONS,
    THOUSANDS_TO_PERSONS,
    ShareOfAggregate,
    ShareOfGdp,
    YearlyMean,
)

SEX = Breakdown("sex", "sex", "sex")

EMPLOYMENT_CELLS = Slice({"lfsa_egan22d": DETAILED_SECTORS}, {"unit": "THS_PER"})
TURNOVER_CELLS = Slice(BUSINESS_CUBES, {"indic_sb": "V12110"})

# Sectors that the R&D and FATS cubes report individually; the rest are only available in aggregated groups.
_RD_SECTORS = ("C25", "C28", "C31", "C33", "F", "M71", "M72", "N77", "N78", "N81")
_FATS_SECTORS = ("C28", "C33", "F", "M72", "N77")

_INNOVATION_CELLS = Slice({"inn_cis13_exp": WIDE_SECTORS}, {"expend": "INN"})
_INNOVATION_SIZE = Breakdown("size_class", "sizeclas", "innovation_size")


def _construction_slice(cube_code: str, **dims: str) -> Slice:
    """Return a construction-only slice of a NACE section-level cube, since every other section mixes sectors."""
    return Slice({cube_code: (CONSTRUCTION,)}, dims)


EMPLOYMENT_BY_SEX = Dataset(
    "employment_by_sex",
    EMPLOYMENT_CELLS.narrowed(age="Y_GE15"),
    unit="Persons",
    breakdowns=[SEX],
    weight_type="persons_employed",
    measure=THOUSANDS_TO_PERSONS,
)
EMPLOYMENT_BY_AGE_SEX = Dataset(
    "employment_by_age_sex",
    EMPLOYMENT_CELLS,
    unit="Persons",
    breakdowns=[SEX, Breakdown("age", "age", "age")],
    weight_type="persons_employed",
    measure=THOUSANDS_TO_PERSONS,
)
TURNOVER = Dataset(
    "turnover", TURNOVER_CELLS, unit="EUR million", weight_type="turnover"
)
ENTERPRISES_BY_SIZE = Dataset(
    "enterprises_by_size",
    Slice(SIZE_CLASS_CUBES, {"indic_sb": "V11110"}),
    unit="Number",
    breakdowns=[Breakdown("size_class", "size_emp", "size")],
    weight_type="enterprises",
)
TRAINING_PARTICIPATION = Dataset(
    "training_participation",
    _construction_slice("trng_lfs_08b", unit="PC"),
    unit="Percentage",
    breakdowns=[SEX, Breakdown("age", "age", "age_training")],
)
RD_EXPENDITURE = Dataset(
    "rd_expenditure",
    Slice({"rd_e_berdindr2": _RD_SECTORS}, {"unit": "MIO_EUR"}),
    unit="EUR million",
)
HOURS_WORKED = Dataset(
    "hours_worked",
    _construction_slice(
        "lfsa_ewhun2", unit="HR", wstatus="EMP", worktime="TOTAL", age="Y_GE15", sex="T"
    ),
    unit="Hours",
)
FDI_INWARD = Dataset(
    "fdi_inward",
    _construction_slice(
        "bop_fdi6_pos",
        stk_flow="NI",
        fdi_item="DI__D__F",
        currency="MIO_EUR",
        counterp="IMM",
        entity="TOTAL",
        partner="WRL_REST",
    ),
    unit="EUR million",
)
INVESTMENT_PER_PERSON = Dataset(
    "investment_per_person",
    _construction_slice(
        "nama_10_cp_a21", na_item="NCS_EMP", asset10="N11N", unit="I20"
    ),
    unit="Index (2020=100)",
)
IP_INVESTMENT = Dataset(
    "ip_investment",
    _construction_slice(
        "nama_10_a64_p5", na_item="P51G", asset10="N117G", unit="CP_MEUR"
    ),
    unit="EUR million",
)
EDUCATION_LEVEL = Dataset(
    "education_level",
    _construction_slice("edat_lfs_9910", unit="PC", age="Y25-64"),
    unit="Percentage",
    breakdowns=[SEX, Breakdown("education_level", "isced11", "education")],
)
TEMPORARY_EMPLOYMENT = Dataset(
    "temporary_employment",
    _construction_slice("lfsa_etgan2", age="Y_GE15", unit="THS_PER"),
    unit="Persons",
    breakdowns=[SEX],
    weight_type="persons_employed",
    measure=THOUSANDS_TO_PERSONS,
)
HAZARDOUS_WASTE = Dataset(
    "hazardous_waste",
    _construction_slice("env_wasgen", hazard="HAZ", waste="TOTAL", unit="T"),
    unit="Tonnes",
)
ICT_USAGE = Dataset(
    "ict_usage",
    _construction_slice(
        "isoc_r_ci_cm_pn2", unit="PC_EMP", indic_is="P_IUSE", size_emp="GE10"
    ),
    unit="Percentage",
)
INTERNET_ACCESS = Dataset(
    "internet_access",
    _construction_slice("isoc_r_ci_in_en2", unit="PC_ENT"),
    unit="Percentage of enterprises",
    breakdowns=[Breakdown("internet_access", "indic_is", "internet")],
    weight_type="enterprises",
)
AI_USAGE = Dataset(
    "ai_usage",
    _construction_slice("isoc_r_eb_ain2", unit="PC_ENT"),
    unit="Percentage of enterprises",
    breakdowns=[Breakdown("ai_usage", "indic_is", "ai")],
    weight_type="enterprises",
)
DATA_ANALYTICS = Dataset(
    "data_analytics",
    _construction_slice("isoc_eb_dan2", unit="PC_ENT", indic_is="E_DAOWN"),
    unit="Percentage of enterprises",
    weight_type="enterprises",
)
INNOVATION_EXPENDITURE = Dataset(
    "innovation_expenditure",
    _INNOVATION_CELLS.narrowed(unit="THS_EUR"),
    unit="EUR million",
    breakdowns=[_INNOVATION_SIZE],
    measure=THOUSANDS_TO_MILLIONS,
)
INNOVATION_EXPENDITURE_PCT = Dataset(
    "innovation_expenditure_pct",
    _INNOVATION_CELLS.narrowed(unit="PC_EXP"),
    unit="Percentage of total expenditure",
    breakdowns=[_INNOVATION_SIZE],
)
PRODUCTION_INDEX = Dataset(
    "production_index",
    Slice(
        {"sts_copr_m": DIVISIONS}, {"unit": "I21", "s_adj": "SCA", "indic_bt": "PRD"}
    ),
    unit="Index (2021=100)",
    measure=YearlyMean(),
)
FATS_VALUE_ADDED = Dataset(
    "fats_value_added",
    Slice({"fats_activ": _FATS_SECTORS}, {"indic_sbs": "AV_MEUR"}),
    unit="EUR million",
    breakdowns=[Breakdown("controlling_country", "c_ctrl", "control")],
)
TURNOVER_SHARE_EU = Dataset(
    "turnover_share_eu",
    TURNOVER_CELLS,
    unit="Percentage",
    weight_type="turnover",
    measure=ShareOfAggregate(),
)
TURNOVER_SHARE_GDP = Dataset(
    "turnover_share_gdp",
    TURNOVER_CELLS,
    unit="Percentage",
    weight_type="turnover",
    measure=ShareOfGdp(),
)

# Datasets published by a full pipeline run.
DATASETS = (
    EMPLOYMENT_BY_SEX,
    EMPLOYMENT_BY_AGE_SEX,
    TURNOVER,
    ENTERPRISES_BY_SIZE,
    TRAINING_PARTICIPATION,
    RD_EXPENDITURE,
    HOURS_WORKED,
    FDI_INWARD,
    INVESTMENT_PER_PERSON,
    IP_INVESTMENT,
    EDUCATION_LEVEL,
    TEMPORARY_EMPLOYMENT,
    HAZARDOUS_WASTE,
    ICT_USAGE,
    INTERNET_ACCESS,
    AI_USAGE,
    DATA_ANALYTICS,
    INNOVATION_EXPENDITURE,
    INNOVATION_EXPENDITURE_PCT,
    PRODUCTION_INDEX,
    FATS_VALUE_ADDED,
    TURNOVER_SHARE_EU,
    TURNOVER_SHARE_GDP,
)
