"""Parse a single CSV line with strict quote validation.

Spark's CSV reader silently repairs malformed quoting, which would shift values between columns.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
_LINE = rf"\A(?:(?:{_FIELD}),)*+\z"


def parse_csv_fields(line: str) -> str:
    """Parse ``line`` into an array of unquoted fields, or null if its quoting is malformed.

    A field that starts with a quote must end at its closing quote and escape embedded quotes by
    doubling them. Anywhere else, quotes and backslashes are literal characters.
    """
    terminated = f"concat({line}, ',')"
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                    WHEN {terminated} RLIKE r'{_LINE}' THEN transform(
                        regexp_extract_all({terminated}, r'({_FIELD}),', 1),
                        field -> if(startswith(field, '"'), {unquoted}, field)) END"""
