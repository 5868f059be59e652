"""Seed lookup tables for a new installation, to be maintained manually afterwards."""

from pyspark.sql import SparkSession

from recallmill.schemas import INPUT_SCHEMAS
from recallmill.sources.tables import write_table

# Cause categories and their regexes for lower-cased recall reasons, in priority order.
CAUSE_PATTERNS = {
    "Undeclared Allergen": r"undeclared|allerg|does not declare|fail(s)?\s+to\s+declare",
    "Listeria": r"listeria",
    "Salmonella": r"salmonella",
    "E. coli": r"e\.?\s?coli",
    "Foreign Material": r"foreign material|foreign object|metal|plastic|glass fragment",
    "Heavy Metal Contamination": r"\blead\b|arsenic|mercury|cadmium",
    "Pesticide/Chemical": r"pesticide|chemical residue|contamina.*chemical",
    "Temperature Abuse/Spoilage": (
        r"temperature abus|not stored refrigerat|spoilage|swollen|\bbloat|leak"
    ),
    "Labeling/Misbranding": r"mislabel|label(l)?ing|misbranded|incorrect label",
    "Insanitary/Processing": (
        r"insanitary|underprocess|unapproved process|under-process|\bgmp\b|good manufacturing practice"
    ),
    "Other Pathogen/Contamination": r"contamina|bacteria|pathogen|norovirus|mold",
}

# Postal codes and names of the 50 states, the District of Columbia and three territories.
STATES = """
    AL Alabama, AK Alaska, AZ Arizona, AR Arkansas, CA California, CO Colorado, CT Connecticut,
    DE Delaware, FL Florida, GA Georgia, HI Hawaii, ID Idaho, IL Illinois, IN Indiana, IA Iowa,
    KS Kansas, KY Kentucky, LA Louisiana, ME Maine, MD Maryland, MA Massachusetts, MI Michigan,
    MN Minnesota, MS Mississippi, MO Missouri, MT Montana, NE Nebraska, NV Nevada, NH New Hampshire,
    NJ New Jersey, NM New Mexico, NY New York, NC North Carolina, ND North Dakota, OH Ohio,
    OK Oklahoma, OR Oregon, PA Pennsylvania, RI Rhode Island, SC South Carolina, SD South Dakota,
    TN Tennessee, TX Texas, UT Utah, VT Vermont, VA Virginia, WA Washington, WV West Virginia,
    WI Wisconsin, WY Wyoming, DC District of Columbia, PR Puerto Rico, GU Guam, VI Virgin Islands
"""

# Tokens that common CSV readers parse as null when they make up the entire field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Corrected initiation dates, by recall number, for known typos in the source data.
DATE_CORRECTIONS = {"F-0880-2013": "20121207"}


def write_starter_lookups(spark: SparkSession, folder: str) -> None:
    """Write the four lookup tables to ``folder``. The tables must not already exist."""
    tables = {
        "reason_rules": [
            (rule_id, category, pattern, None)
            for rule_id, (category, pattern) in enumerate(
                CAUSE_PATTERNS.items(), start=1
            )
        ],
        "state_codes": [entry.strip().split(" ", 1) for entry in STATES.split(",")],
        "missing_tokens": [[token] for token in MISSING_TOKENS],
        "date_corrections": [
            (*correction, "Mistyped year") for correction in DATE_CORRECTIONS.items()
        ],
    }
    for name, rows in tables.items():
        write_table(
            spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1), folder, name
        )
