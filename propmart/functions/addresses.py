"""Normalize the components of French addresses."""

from propmart.functions.quoting import literals

# Land registry abbreviations for the street type, which is the first word of a street name.
STREET_TYPES = {
    "ALL": "ALLEE",
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BD": "BOULEVARD",
    "CHE": "CHEMIN",
    "CHEM": "CHEMIN",
    "CRS": "COURS",
    "FG": "FAUBOURG",
    "HAM": "HAMEAU",
    "IMP": "IMPASSE",
    "LOT": "LOTISSEMENT",
    "PAS": "PASSAGE",
    "PL": "PLACE",
    "R": "RUE",
    "RES": "RESIDENCE",
    "RTE": "ROUTE",
    "SQ": "SQUARE",
}
# Accented uppercase letters and their ASCII equivalents.
ACCENTED = "ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜŸ"
PLAIN = "AAACEEEEIIOOUUUY"
# Missing-value placeholders, as they appear after normalization.
NULL_PLACEHOLDERS = ("", "NA", "NULL", "N C")


def normalize_text(text: str) -> str:
    """Uppercase ``text`` and strip accents and punctuation; blanks and placeholders become null."""
    unaccented = f"translate(upper({text}), '{ACCENTED}', '{PLAIN}')"
    unaccented = rf"regexp_replace(replace(replace({unaccented}, 'Œ', 'OE'), 'Æ', 'AE'), r'\p{{M}}', '')"
    normalized = rf"trim(regexp_replace({unaccented}, r'[^\p{{L}}0-9]+', ' '))"
    return f"get(array_except(array({normalized}), array({literals(NULL_PLACEHOLDERS)})), 0)"


def street_name(street: str) -> str:
    """Expand the abbreviations in an already normalized street name."""
    prefix = f"substring_index({street}, ' ', 1)"
    type_map = (
        f"map({literals(word for pair in STREET_TYPES.items() for word in pair)})"
    )
    expanded = f"coalesce({type_map}[{prefix}], {prefix}) || substring({street}, length({prefix}) + 1)"
    return rf"regexp_replace({expanded}, r'\bST(E?)\b', 'SAINT$1')"


def house_number(number: str) -> str:
    """Extract the leading digits of a house number without zero padding, or null if none remain."""
    return f"nullif(regexp_extract({number}, '^0*([1-9][0-9]*)'), '')"


def house_suffix(number: str, suffix: str) -> str:
    """Extract the house number's suffix letter from either field: "12 bis" and "12B" give B."""
    raw_suffix = (
        f"upper(concat_ws(' ', regexp_replace({number}, '^[0-9]+', ''), {suffix}))"
    )
    pattern = r"^ *(BIS|TER|QUATER|[A-Z])\b"
    return f"nullif(left(regexp_extract({raw_suffix}, r'{pattern}'), 1), '')"
