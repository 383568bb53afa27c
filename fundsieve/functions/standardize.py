"""Standardize countries and build match keys for names. Each function takes a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsieve.functions.literals import sql_list

# Uppercase aliases for each canonical country name.
COUNTRY_ALIASES = {
    "US": ("US", "USA", "U.S.A.", "UNITED STATES"),
    "UK": ("UK", "ENGLAND", "BRITAIN", "UNITED KINGDOM"),
}

# Reporting regions and their standardized countries.
REGIONS = {
    "North America": ("US", "Canada", "Mexico"),
    "South America": ("Brazil", "Venezuela"),
    "Europe": ("UK", "France", "Germany", "Netherlands", "Russia"),
    "Middle East": ("Iran", "Syria", "Yemen", "Uae"),
    "Asia": (
        "India",
        "Pakistan",
        "Afghanistan",
        "Myanmar",
        "Japan",
        "Singapore",
        "North Korea",
    ),
    "Africa": ("Nigeria",),
    "Oceania": ("Australia",),
}
UNMAPPED_REGION = "Unmapped"

# Word delimiters: whitespace and any ASCII punctuation except the apostrophe (x27).
_WORD_END = r"([\p{IsWhite_Space}\p{Punct}&&[^\x27]])"


def standard_country(column: str) -> Column:
    """'US' or 'UK' for their aliases; any other name with each word capitalized, as in 'Guinea-Bissau'."""
    trimmed = f"trim({column})"
    alias_cases = " ".join(
        f"WHEN upper({trimmed}) IN {sql_list(aliases)} THEN '{country}'"
        for country, aliases in COUNTRY_ALIASES.items()
    )
    # Title-casing is slow, so look up the common spellings of the countries in REGIONS instead.
    known_country_cases = " ".join(
        f"WHEN {trimmed} IN {sql_list((name, name.upper(), name.lower()))} THEN '{name}'"
        for names in REGIONS.values()
        for name in names
        if name not in COUNTRY_ALIASES
    )
    # initcap only splits words on spaces, so temporarily add a space after each delimiter.
    padded = f"regexp_replace({trimmed}, r'{_WORD_END}', '$1 ')"
    return F.expr(
        f"CASE {alias_cases} {known_country_cases} ELSE regexp_replace(initcap({padded}), r'{_WORD_END} ', '$1') END"
    )


def region_of(country: str) -> Column:
    """Map a standardized country to its reporting region."""
    cases = " ".join(
        f"WHEN {country} IN {sql_list(names)} THEN '{region}'"
        for region, names in REGIONS.items()
    )
    return F.expr(f"CASE {cases} ELSE '{UNMAPPED_REGION}' END")


def name_key(column: str) -> Column:
    """Reduce a name to its uppercased ASCII letters, so matching ignores case, spacing and punctuation."""
    return F.expr(f"upper(regexp_replace({column}, '[^A-Za-z]+', ''))")
