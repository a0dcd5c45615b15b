"""Fixed domain values used by the cleaning rules, features and reports.

Each value is a default; the functions that use them take it as a parameter.
"""

# The five borough names a cleaned row may carry, upper case.
BOROUGHS = ("MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND")

# Text values that mean "missing" after trimming and upper-casing a text field.
TEXT_NULL_TOKENS = ("NAN", "NONE", "")

# Values that mean "missing" in a zip code after it is cut to five characters.
ZIPCODE_NULL_TOKENS = ("NAN", "NONE", "nan")

# Date formats of the raw export and the API feed, tried in this order.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd'T'HH:mm:ss.SSS")

# White space stripped from the edges of text fields: ASCII white space, the
# no-break space and the other Unicode space separators. As a regular expression, then as text.
EDGE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
)

# Failure label: a score at or above this threshold fails.
FAIL_SCORE = 14.0
# Grades that mean a failed inspection.
FAIL_GRADES = ("C", "Z", "P")

# Failure rate by calendar month, January to December.
MONTHLY_RISK = (0.613, 0.576, 0.561, 0.534, 0.537, 0.625, 0.633, 0.573, 0.561, 0.563, 0.597, 0.547)

# Fixed failure rate by borough, and the rate used for any other borough.
BOROUGH_RISK = {
    "STATEN ISLAND": 0.606,
    "QUEENS": 0.604,
    "BRONX": 0.602,
    "BROOKLYN": 0.590,
    "MANHATTAN": 0.537,
}
DEFAULT_RISK = 0.575

# Fixed failure rate by cuisine.
CUISINE_RISK = {
    "THAI": 0.774,
    "INDIAN": 0.769,
    "ASIAN/ASIAN FUSION": 0.716,
    "MIDDLE EASTERN": 0.696,
    "CHINESE": 0.685,
    "CARIBBEAN": 0.665,
    "MEXICAN": 0.651,
    "SPANISH": 0.637,
    "LATIN AMERICAN": 0.620,
    "JAPANESE": 0.614,
    "KOREAN": 0.613,
    "BAGELS/PRETZELS": 0.613,
    "JEWISH/KOSHER": 0.600,
    "BAKERY PRODUCTS/DESSERTS": 0.591,
    "JUICE, SMOOTHIES, FRUIT SALADS": 0.581,
    "PIZZA": 0.546,
    "AMERICAN": 0.513,
    "MEDITERRANEAN": 0.509,
    "COFFEE/TEA": 0.496,
    "FROZEN DESSERTS": 0.475,
    "SANDWICHES": 0.338,
    "TEX-MEX": 0.322,
    "HAMBURGERS": 0.309,
    "DONUTS": 0.260,
}
HIGH_RISK_CUISINES = ("THAI", "INDIAN", "ASIAN/ASIAN FUSION", "MIDDLE EASTERN", "CHINESE")
LOW_RISK_CUISINES = ("SANDWICHES", "TEX-MEX", "HAMBURGERS", "DONUTS")

# Cuisine groups in match order: the first group with a keyword contained in
# the cuisine wins; no match gives OTHER.
CUISINE_GROUPS = (
    ("AMERICAN", ("AMERICAN", "HAMBURGERS", "SANDWICHES", "HOTDOGS", "CHICKEN")),
    ("ASIAN", ("CHINESE", "JAPANESE", "KOREAN", "THAI", "VIETNAMESE", "ASIAN")),
    ("LATIN", ("MEXICAN", "LATIN AMERICAN", "SPANISH", "CARIBBEAN", "CUBAN", "PERUVIAN")),
    ("EUROPEAN", ("ITALIAN", "FRENCH", "GERMAN", "GREEK", "POLISH", "RUSSIAN")),
    ("BAKERY_CAFE", ("BAKERY", "COFFEE/TEA", "DONUTS", "BAGELS", "ICE CREAM", "FROZEN DESSERTS")),
    ("PIZZA", ("PIZZA", "PIZZA/ITALIAN")),
    ("INDIAN", ("INDIAN", "BANGLADESHI", "PAKISTANI")),
    ("MIDDLE_EASTERN", ("MIDDLE EASTERN", "TURKISH", "EGYPTIAN", "MOROCCAN")),
)

# Violation codes by kind.
PEST_CODES = ("04L", "04M", "04N", "08A")
TEMPERATURE_CODES = ("02B", "02G")
HIGH_RISK_CODES = PEST_CODES + TEMPERATURE_CODES + ("04A", "04H")

# Centre latitude and longitude of each borough.
BOROUGH_CENTROIDS = {
    "MANHATTAN": (40.7831, -73.9712),
    "BROOKLYN": (40.6782, -73.9442),
    "QUEENS": (40.7282, -73.7949),
    "BRONX": (40.8448, -73.8648),
    "STATEN ISLAND": (40.5795, -74.1502),
}

# Risk bands of a failure probability: level, lower bound, colour, description.
RISK_BANDS = (
    ("HIGH", 0.7, "#ff4444", "Immediate attention recommended"),
    ("MEDIUM", 0.4, "#ffaa00", "Monitor closely"),
    ("LOW", None, "#00C851", "Normal risk profile"),
)

# Map marker colours by historical failure rate: colour and lower bound.
MAP_COLOURS = (("red", 0.5), ("orange", 0.3), ("green", None))

# Letter grade a score implies: highest score of A, highest score of B.
GRADE_A_MAX = 13.0
GRADE_B_MAX = 27.0

# Minimum rows before a learned area or cuisine rate is used.
AREA_MIN_ROWS = 20
CUISINE_MIN_ROWS = 50

# Year range mapped onto [0, 1] by the normalised year feature.
YEAR_NORM_FROM = 2022
YEAR_NORM_TO = 2025

# Gap in days above which an inspection counts as overdue.
OVERDUE_DAYS = 365

# Valid restaurant ids: eight-digit whole numbers.
CAMIS_MIN = 10_000_000
CAMIS_MAX = 99_999_999

# Cleaning cut-off date, and the first year of the test split.
DEFAULT_AS_OF = "2025-12-31"
TEST_YEAR = 2024
