"""Default member states and code lists, used when the input folder does not provide them."""

# The 27 member states of the European Union, by area code.
MEMBER_STATES = {
    "AT": "Austria",
    "BE": "Belgium",
    "BG": "Bulgaria",
    "CY": "Cyprus",
    "CZ": "Czech Republic",
    "DE": "Germany",
    "DK": "Denmark",
    "EE": "Estonia",
    "EL": "Greece",
    "ES": "Spain",
    "FI": "Finland",
    "FR": "France",
    "HR": "Croatia",
    "HU": "Hungary",
    "IE": "Ireland",
    "IT": "Italy",
    "LT": "Lithuania",
    "LU": "Luxembourg",
    "LV": "Latvia",
    "MT": "Malta",
    "NL": "Netherlands",
    "PL": "Poland",
    "PT": "Portugal",
    "RO": "Romania",
    "SE": "Sweden",
    "SI": "Slovenia",
    "SK": "Slovakia",
}

# The codes to include for each breakdown, mapped to their published labels.
CODE_LISTS = {
    "sex": {"M": "Males", "F": "Females", "T": "Total"},
    "age": {
        "Y15-24": "15-24",
        "Y25-49": "25-49",
        "Y50-64": "50-64",
        "Y_GE65": "65+",
        "Y_GE15": "Total (15+)",
    },
    "age_training": {
        "Y18-24": "18-24",
        "Y25-54": "25-54",
        "Y55-74": "55-74",
        "Y18-74": "Total (18-74)",
    },
    "size": {
        "TOTAL": "Total",
        "0-9": "0-9 employees",
        "10-19": "10-19 employees",
        "20-49": "20-49 employees",
        "50-249": "50-249 employees",
        "GE250": "250+ employees",
    },
    "innovation_size": {
        "TOTAL": "Total",
        "10-49": "10-49 employees",
        "50-249": "50-249 employees",
        "GE250": "250+ employees",
    },
    "education": {
        "ED0-2": "Less than upper secondary",
        "ED3_4": "Upper secondary and post-secondary non-tertiary",
        "ED5-8": "Tertiary",
    },
    "internet": {
        "E_IUSE_GT10": ">10% of employees",
        "E_IUSE_GT50": ">50% of employees",
    },
    "ai": {
        "E_AI_TX": "Don't use any AI",
        "E_AI_TANY": "At least 1 AI technology",
        "E_AI_TGE2": "At least 2 AI technologies",
        "E_AI_TGE3": "At least 3 AI technologies",
    },
    "control": {
        "BE": "Belgium",
        "BG": "Bulgaria",
        "CZ": "Czechia",
        "DK": "Denmark",
        "DE": "Germany",
        "EE": "Estonia",
        "IE": "Ireland",
        "EL": "Greece",
        "ES": "Spain",
        "FR": "France",
        "HR": "Croatia",
        "IT": "Italy",
        "CY": "Cyprus",
        "LV": "Latvia",
        "LT": "Lithuania",
        "LU": "Luxembourg",
        "HU": "Hungary",
        "MT": "Malta",
        "NL": "Netherlands",
        "AT": "Austria",
        "PL": "Poland",
        "PT": "Portugal",
        "RO": "Romania",
        "SI": "Slovenia",
        "SK": "Slovakia",
        "FI": "Finland",
        "SE": "Sweden",
        "INT_EU27_2020": "Intra-EU27",
        "IS": "Iceland",
        "LI": "Liechtenstein",
        "NO": "Norway",
        "CH": "Switzerland",
        "UK": "United Kingdom",
        "TR": "Türkiye",
        "RU": "Russia",
        "EXT_EU27_2020": "Extra-EU27",
        "EXT_EU_NAL": "Extra-EU, not allocated",
        "CA": "Canada",
        "US": "United States",
        "CN_X_HK": "China (excl. Hong Kong)",
        "HK": "Hong Kong",
        "JP": "Japan",
        "IL": "Israel",
        "AU": "Australia",
        "NZ": "New Zealand",
        "DOM": "Domestic",
        "ESC_UCI": "Equally-shared control",
        "OFFSHO": "Offshore financial centers",
        "WORLD": "All countries",
        "WRL_REST": "Rest of the world",
    },
}

DEFAULT_ROWS = {
    "areas": [(geo, name, None, True) for geo, name in MEMBER_STATES.items()],
    "code_labels": [
        (name, code, label)
        for name, labels in CODE_LISTS.items()
        for code, label in labels.items()
    ],
}
