"""Domain rules of the attribution job, held as data.

Everything that decides *which* rows count and *how* codes translate lives here,
so that a new country, pair or fraction is a configuration change and not a
code change.  The operators take these values as default arguments.
"""

from __future__ import annotations

# The four risk -> disease pairs, in the order the warehouse lists them.
PAIRS = (
    "smoking_lung_cancer",
    "bmi_cardiovascular",
    "pollution_respiratory",
    "alcohol_cirrhosis",
)

# Short names used in the country-year summary columns (total_lc, attr_lc, ...).
PAIR_SHORT_NAMES = {
    "smoking_lung_cancer": "lc",
    "bmi_cardiovascular": "cvd",
    "pollution_respiratory": "resp",
    "alcohol_cirrhosis": "cirr",
}

# Column names used in the verification matrix and the risk comparison.
PAIR_MATRIX_NAMES = {
    "smoking_lung_cancer": "smoking_lc",
    "bmi_cardiovascular": "bmi_cvd",
    "pollution_respiratory": "pollution_resp",
    "alcohol_cirrhosis": "alcohol_cirr",
}

# Each fact table stores its total under its own column name.
PAIR_TOTAL_COLUMNS = {
    "smoking_lung_cancer": "lung_cancer_deaths",
    "bmi_cardiovascular": "cvd_deaths",
    "pollution_respiratory": "respiratory_deaths",
    "alcohol_cirrhosis": "cirrhosis_deaths",
}

# --- Source A: coded estimates (totals and risk-attributable deaths) -----------

# pair -> (risk_id, cause_ids); codes compare as exact text.
CODED_PAIRS = {
    "smoking_lung_cancer": ("99", ("426",)),
    "bmi_cardiovascular": ("108", ("493", "498")),
    "pollution_respiratory": ("85", ("509", "322")),
    "alcohol_cirrhosis": ("102", ("521",)),
}

# Coded sex ids.
CODED_SEX = {"1": "M", "2": "F", "3": "B"}

# Detailed coded age ids -> age band.
CODED_AGE = {
    "1": "0-14",
    "23": "0-14",
    "8": "15-49",
    "9": "15-49",
    "10": "15-49",
    "11": "15-49",
    "12": "15-49",
    "13": "15-49",
    "14": "15-49",
    "25": "50-69",
    "19": "70+",
    "20": "70+",
    "21": "70+",
}

CODED_MEASURE_DEATHS = "1"
CODED_METRIC_NUMBER = "1"
CODED_YEARS = (2014, 2023)

# Older numeric age-id ranges -> band: (low, high, band), inclusive.
AGE_ID_RANGES = ((2, 4, "0-14"), (8, 17, "15-49"), (18, 21, "50-69"), (22, 25, "70+"))

# Free age text "a-b ...": band by the start a; (exclusive upper bound, band).
AGE_RANGE_STARTS = ((15, "0-14"), (50, "15-49"), (70, "50-69"))
AGE_RANGE_LAST_BAND = "70+"

# --- Source B: rates per 100,000 and population ---------------------------------

# Rate table -> (pair, attributable fraction).  The spellings are the source's own.
RATE_TABLES = {
    "dm_lung_cancer_sdr": ("smoking_lung_cancer", 0.80),
    "dm_ischaemic_heart_sdr": ("bmi_cardiovascular", 0.15),
    "dm_chronic_lover_respiratory_sdr": ("pollution_respiratory", 0.20),
    "dm_liver_disiasee_sdr": ("alcohol_cirrhosis", 0.48),
}
RATE_PER = 100000.0

# The pair each exposure table describes (no table covers body-mass index).
EXPOSURE_PAIRS = {
    "lm_tobaco": "smoking_lung_cancer",
    "lm_alcohol_use_disorders": "alcohol_cirrhosis",
    "em_air_polution": "pollution_respiratory",
}

# --- Source C: registry counts ---------------------------------------------------

# disease_id -> (pair, attributable fraction).
REGISTRY_DISEASES = {
    12: ("smoking_lung_cancer", 0.75),
    41: ("bmi_cardiovascular", 0.15),
    52: ("pollution_respiratory", 0.20),
    57: ("alcohol_cirrhosis", 0.55),
}

# --- Source D: labelled extracts -------------------------------------------------

LABELLED_TOTALS_FILE = "total_deaths.csv"
LABELLED_ATTRIBUTABLE_FILE = "attributable_deaths.csv"
LABELLED_MEASURE = "Deaths"
LABELLED_METRIC = "Number"
LABELLED_SEX = {"Male": "M", "Female": "F"}

# pair -> (risk label, cause labels); labels compare exactly.
LABELLED_PAIRS = {
    "smoking_lung_cancer": ("Smoking", ("Tracheal, bronchus, and lung cancer",)),
    "bmi_cardiovascular": (
        "High body-mass index",
        ("Cardiovascular diseases", "Ischemic heart disease"),
    ),
    "pollution_respiratory": (
        "Particulate matter pollution",
        ("Chronic respiratory diseases", "Chronic obstructive pulmonary disease"),
    ),
    "alcohol_cirrhosis": ("High alcohol use", ("Cirrhosis and other chronic liver diseases",)),
}

# Exact age labels -> band; other labels containing "all ages" (any case) are ALL.
LABELLED_AGE = {
    "<5 years": "0-14",
    "5-14 years": "0-14",
    "15-49 years": "15-49",
    "15-19 years": "15-49",
    "20-24 years": "15-49",
    "25-29 years": "15-49",
    "30-34 years": "15-49",
    "35-39 years": "15-49",
    "40-44 years": "15-49",
    "45-49 years": "15-49",
    "50-69 years": "50-69",
    "70+ years": "70+",
    "70-74 years": "70+",
    "75-79 years": "70+",
    "80+ years": "70+",
}
ALL_AGES_MARKER = "all ages"

# Older labelled path: risk id -> pair, one location, 2014-2018, total = attributable.
LEGACY_RISK_IDS = {
    99: "smoking_lung_cancer",
    108: "bmi_cardiovascular",
    380: "pollution_respiratory",
    102: "alcohol_cirrhosis",
}
LEGACY_SEX = {"Male": "M", "Female": "F", "Both": "B"}
LEGACY_YEARS = (2014, 2018)
LEGACY_LOCATION = "swiss"

# --- Year windows and countries ---------------------------------------------------

DEFAULT_YEARS = (2013, 2023)

COUNTRY_USA = "USA"
COUNTRY_DEU = "DEU"
COUNTRY_SWE = "SWE"
COUNTRY_CHE = "CHE"
AGE_ALL = "ALL"

# --- Warehouse dimensions (ids follow list order, from 1) --------------------------

DIM_COUNTRY = (
    ("CHE", "Switzerland"),
    ("DEU", "Germany"),
    ("SWE", "Sweden"),
    ("USA", "United States"),
)
DIM_SEX = (("M", "Male"), ("F", "Female"), ("B", "Both"))
# (code, name, age_from, age_to)
DIM_AGE_GROUP = (
    ("0-14", "0-14 years", 0, 14),
    ("15-49", "15-49 years", 15, 49),
    ("50-69", "50-69 years", 50, 69),
    ("70+", "70+ years", 70, None),
    ("ALL", "All ages", 0, None),
)
DIM_YEARS = tuple(range(2013, 2024))

# Fixed population figures used by the per-capita report.
FIXED_POPULATION = {
    "USA": 326_000_000,
    "DEU": 83_000_000,
    "SWE": 10_500_000,
    "CHE": 8_500_000,
}

# Minimum tuple width of every known dump table, by table name.
DUMP_TABLE_WIDTHS = {
    "fact_disease": 8,
    "fact_disease_risk": 9,
    "population": 5,
    "dm_lung_cancer_sdr": 4,
    "dm_ischaemic_heart_sdr": 4,
    "dm_chronic_lover_respiratory_sdr": 4,
    "dm_liver_disiasee_sdr": 4,
    "lm_tobaco": 5,
    "disease_data": 7,
    "faktor_data": 7,
    "rok": 2,
}

# Published official ranges of attributable deaths: (country, pair, year, low, high).
OFFICIAL_RANGES = (
    ("USA", "smoking_lung_cancer", 2017, 100_000, 110_000),
    ("USA", "alcohol_cirrhosis", 2017, 23_000, 26_000),
    ("DEU", "smoking_lung_cancer", 2017, 25_000, 30_000),
)

# What counts nobody twice: no both-sexes rows, the national population without totals and
# open-ended ages, causes that no wider cause contains, and ages that do not overlap.
ONCE_SEX_IDS = ("1", "2")
ONCE_POPULATION_COUNTRY = "DEU"
OVERLAPPING_POPULATION_AGES = ("Total", "<1 year", "90 years and over")
CONTAINED_CAUSES = ("Ischemic heart disease", "Chronic obstructive pulmonary disease")
ONCE_AGES = ("<5 years", "5-14 years", "15-49 years", "50-69 years", "70+ years")

# The dumps as delivered, with the tables that the attributions take from each.
DUMP_FILES = {
    "usa.sql": ("fact_disease", "fact_disease_risk"),
    "germany.sql": ("population", *RATE_TABLES),
    "sweden.sql": ("disease_data", "rok"),
}
