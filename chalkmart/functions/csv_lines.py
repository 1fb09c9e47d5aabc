"""Strict RFC 4180 parsing with one record per line.

Spark's CSV reader repairs stray and unclosed quotes and drops some characters. Staging must reject
malformed quoting and preserve every character, so lines are validated and split with regexes.
"""

from collections.abc import Sequence

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'


def is_valid_record(line: str, field_count: int) -> str:
    """True if the line is one well-formed record of exactly `field_count` fields."""
    expected_commas = field_count - 1
    matches_regex = rf"{line} RLIKE r'\A{_FIELD}(?:,{_FIELD}){{{expected_commas}}}\z'"
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ',', ''))"
    return f"""IF(contains({line}, '"'), {matches_regex}, {comma_count} = {expected_commas})"""


def is_header(line: str, columns: Sequence[str]) -> str:
    """True if the line lists the columns in order, ignoring case, quotes and a byte-order mark."""
    header_pattern = ",".join(f'(?:{column}|"{column}")' for column in columns)
    return rf"({line} RLIKE r'(?i)\A\x{{FEFF}}?{header_pattern}\z')"


def split_record(line: str) -> str:
    """Split a well-formed record into unquoted fields. Empty fields become null."""
    field_pattern = f',"?((?<="){_QUOTED_TEXT}|[^,]*+)'
    extracted_fields = f"regexp_extract_all(concat(',', {line}), r'{field_pattern}', 1)"
    fields = f"""IF(contains({line}, '"'), {extracted_fields}, split({line}, ','))"""
    return f"""transform({fields}, field -> IF(field = '', NULL, replace(field, '""', '"')))"""
