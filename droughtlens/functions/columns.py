"""Column expressions: name cleaning, month resolution, safe arithmetic.

Every function maps Columns to a Column built from Spark built-ins, so it runs
inside whole-stage code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from droughtlens.config import MONTH_ABBREVIATIONS, MONTH_FULL_NAMES

# Unicode White_Space written as a character class that Java and RE2 read alike.
WHITE_SPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case each letter that follows a non-letter (or starts the text), lower the rest.

    The text is split after every non-letter (a combining mark belongs to the letter
    before it); each piece then starts at a word boundary, so upper-casing its first character and lower-casing the rest gives
    the title case without a per-row Python function. A letter whose upper case is
    several letters (as German sharp s) keeps only the first of them in upper case.
    """
    def capitalised(piece: Column) -> Column:
        first = F.upper(F.substring(piece, 1, 1))
        return F.concat(F.substring(first, 1, 1), F.lower(F.substring(first, 2, 9)), F.lower(F.substring(piece, 2, 1 << 30)))

    pieces = F.split(_col(c), r"(?<=[^\p{L}\p{M}])", -1)
    return F.array_join(F.transform(pieces, capitalised), "")


def trim_white_space(c) -> Column:
    """Strip Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def clean_name(c) -> Column:
    """Clean a raw county name: '-', '/', '_' to spaces, drop ASCII apostrophes, trim, title-case.

    Inner double spaces and curly apostrophes survive on purpose: such names do not
    match the zone list. Names of ASCII letters and spaces, nearly all, take a short way
    that is cheap enough to clean every row where it is read.
    """
    spaced = F.translate(_col(c), "-/_'", "   ")
    return F.when(spaced.rlike("^[A-Za-z ]*$"), F.initcap(F.trim(spaced))).otherwise(title_case(trim_white_space(spaced)))


def nan_to_null(c) -> Column:
    """NaN becomes null, so aggregates and comparisons treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_divide(a, b) -> Column:
    """a / b, null when either side is null or b is zero."""
    return F.try_divide(_col(a), _col(b))


def month_lookup_map() -> Column:
    """Literal map from exact English month names (short and full) to 1-12."""
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS):
        pairs += [F.lit(name), F.lit(i + 1)]
    for i, name in enumerate(MONTH_FULL_NAMES):
        if name not in MONTH_ABBREVIATIONS:
            pairs += [F.lit(name), F.lit(i + 1)]
    return F.create_map(*pairs)


def month_number(month_text, month_num) -> Column:
    """Number of an exactly spelled month name, else the given month number."""
    return F.coalesce(F.try_element_at(month_lookup_map(), _col(month_text)), _col(month_num).cast("int"))


def month_abbreviation(month) -> Column:
    """'Jan'..'Dec' for 1-12, null otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.get(names, _col(month) - 1)


def lookup(c, pairs, otherwise=None) -> Column:
    """Map values through (key, label) pairs; unmatched values give `otherwise` (null by default)."""
    c = _col(c)
    expr = None
    for key, label in pairs:
        cond = c.isin(*key) if isinstance(key, (tuple, list)) else (c == F.lit(key))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return expr


def mid_month_date(year, month) -> Column:
    """The 15th of the month, null unless the month is 1-12."""
    m = _col(month)
    return F.when(m.between(1, 12), F.make_date(_col(year), m, F.lit(15)))


def text_or_na(c) -> Column:
    """Text of a value as printed in ids: null prints as 'NA'."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def joined_id(*cols, sep: str = "_") -> Column:
    """Join parts with a separator, printing null parts as 'NA'."""
    return F.concat_ws(sep, *[text_or_na(c) for c in cols])


def is_in(c, values) -> Column:
    """Membership that is never null: a null value is not a member."""
    return F.coalesce(_col(c).isin(*values), F.lit(False))
