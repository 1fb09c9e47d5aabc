"""String key comparison and normalization. Only U+0020 is trimmed and only A-Z is lowercased."""

from string import ascii_lowercase, ascii_uppercase

CODE_DIGITS = 8


def is_blank(text: str) -> str:
    """True if the string is empty or contains only spaces; null for null input."""
    return f"(trim({text}) = '')"


def is_missing(text: str) -> str:
    """True if the string is null, empty or contains only spaces."""
    return f"({text} IS NULL OR {is_blank(text)})"


def lower_ascii(text: str) -> str:
    """Lowercase A-Z only. Unlike `lower`, this leaves accented letters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_for_comparison(text: str) -> str:
    """Normalize a string to emulate a collation that ignores case and trailing spaces."""
    return lower_ascii(f"rtrim({text})")


def is_well_formed_code(code: str) -> str:
    """True for exactly eight ASCII digits, false for anything else, including null."""
    return rf"coalesce({code} RLIKE r'\A[0-9]{{{CODE_DIGITS}}}\z', false)"


def normalize_code(code: str) -> str:
    """Trim a code and restore missing leading zeros. A blank code becomes null."""
    trimmed = f"trim({code})"
    needs_padding = (
        rf"length({trimmed}) < {CODE_DIGITS} AND {trimmed} RLIKE r'\A[0-9]+\z'"
    )
    return f"IF({needs_padding}, lpad({trimmed}, {CODE_DIGITS}, '0'), nullif({trimmed}, ''))"


def normalize_label(text: str, label: str) -> str:
    """Normalize values to `label` if they differ from it only in case or surrounding spaces."""
    trimmed = f"trim({text})"
    is_variant = f"length({trimmed}) = {len(label)} AND {lower_ascii(trimmed)} = '{label.lower()}'"
    return f"IF({is_variant}, '{label}', {text})"
