"""Column expressions for cleaning scraped text.

Everything here builds native Spark expressions (regexp_replace, translate, split,
array_sort ...), so the work stays inside whole-stage code generation and never enters
Python. ``(?U)`` makes ``\\s`` and ``\\b`` Unicode-aware, which is what catches the
no-break space that the listing site puts inside prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"(?U)\s"

# Street-type keywords that open a street phrase in a listing title, in priority order
# (a later keyword wins over an earlier one; 'foro' is listed twice on purpose).
STREET_KEYWORDS = ["via privata", "via", "viale", "piazzetta", "foro", "cavalcavia", "giardino",
                   "vicolo", "passaggio", "sito", "parco", "sottopasso", "piazza", "piazzale", "largo",
                   "corso", "alzaia", "strada", "ripa", "galleria", "foro", "bastioni"]

# Characters that become separate tokens in an address key.
KEY_PUNCTUATION = "@#!?+&*[]-%.:/();$=><|{}^'`"

# Accented letters folded to plain ones in an address key.
ACCENTS_FROM, ACCENTS_TO = "èéùàòì", "eeuaoi"

# Floor codes used by the listing site and their names.
FLOOR_NAMES = {"T": "Terra", "R": "Piano Rialzato", "S": "Seminterrato", "A": "Ultimo"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove every whitespace character, the no-break space included."""
    return F.regexp_replace(_col(c), WS, "")


def collapse_space(c) -> Column:
    """Collapse whitespace runs (no-break space included) to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WS + "+", " "))


def _try_double(c: Column) -> Column:
    return c.try_cast("double")


def parse_price(c) -> Column:
    """'€ 250.000' -> 250000.0; 'da € 90.000' -> 90000.0; unreadable -> null."""
    return _try_double(F.regexp_replace(strip_space(c), r"da|€|\.", ""))


def auction_flag(c) -> Column:
    """'asta' when the raw price mentions 'da' (an auction base price), else 'no_asta'."""
    return F.when(_col(c).contains("da"), F.lit("asta")).otherwise(F.lit("no_asta"))


def parse_discount(c) -> Column:
    """'(-5.5%)' -> 5.5."""
    return _try_double(F.regexp_replace(strip_space(c), r"[()%\-]", ""))


def parse_area(c) -> Column:
    """'85 m2' -> 85.0; a dot is a decimal point here."""
    return _try_double(F.replace(strip_space(c), F.lit("m2"), F.lit("")))


def recode_floor(c) -> Column:
    """Floor code without whitespace; T, R, S, A become their names, other values pass."""
    raw = strip_space(c)
    expr = raw
    for code, name in reversed(list(FLOOR_NAMES.items())):
        expr = F.when(raw == code, F.lit(name)).otherwise(expr)
    return expr


def prepare_title(c) -> Column:
    """First step of street-phrase extraction: lower-case, drop a comma before a number, expand 'v.le'."""
    t = F.lower(_col(c))
    t = F.regexp_replace(t, r",(?= *[0-9])", "")
    return F.replace(t, F.lit("v.le"), F.lit("viale"))


def keywords_found(t: str) -> Column:
    """Whole-word street keywords present in a prepared title, in one regex pass."""
    alternation = "|".join(sorted(set(STREET_KEYWORDS), key=len, reverse=True))
    return F.regexp_extract_all(F.col(t), F.lit(rf"(?U)\b({alternation})\b"), F.lit(1))


def phrase_from_prepared(t: str, found: str) -> Column:
    """Pick the street phrase from a prepared title column ``t`` and its ``keywords_found`` column.

    Every keyword that occurs as a whole word and whose first 'keyword ' is followed later
    by a comma proposes ``keyword + ' ' + text up to that comma``; the keyword latest in the
    list wins. Punctuation then becomes spaces and whitespace collapses. No candidate gives ''.
    The phrase is cut with plain substring search, so the expression stays small.
    """
    by_priority = list(dict.fromkeys(reversed(STREET_KEYWORDS)))
    kw_array = ", ".join(f"'{k}'" for k in by_priority)
    present = f"array_contains({found}, k)"
    for k in STREET_KEYWORDS:  # a keyword that opens a longer one is present with it
        for longer in STREET_KEYWORDS:
            if longer.startswith(k + " "):
                present = f"({present} OR (k = '{k}' AND array_contains({found}, '{longer}')))"
    start = f"(locate(concat(k, ' '), {t}) + length(k) + 1)"
    comma = f"locate(',', {t}, {start})"
    choose = (f"coalesce(try_element_at(filter(transform(array({kw_array}), k -> "
              f"CASE WHEN {present} AND locate(concat(k, ' '), {t}) > 0 AND {comma} > 0 "
              f"THEN concat(k, ' ', substring({t}, {start}, {comma} - {start})) END), "
              f"x -> x IS NOT NULL), 1), '')")
    phrase = F.regexp_replace(F.expr(choose), r"[:.\-_;,']", " ")
    return F.when(F.col(t).isNull(), F.lit(None).cast("string")).otherwise(collapse_space(phrase))


def with_street_phrase(df, title: str = "title", out: str = "address"):
    """Add the street phrase of a free-text listing title as column ``out``.

    'Trilocale v.le Monza, 12, Milano' gives 'viale monza 12'; a title without a keyword
    followed by a comma gives ''; a null title gives null.
    """
    return (df.withColumn("_title_prepared", prepare_title(title))
            .withColumn("_title_keywords", keywords_found("_title_prepared"))
            .withColumn(out, phrase_from_prepared("_title_prepared", "_title_keywords"))
            .drop("_title_prepared", "_title_keywords"))


def street_name(c) -> Column:
    """Street phrase without digits, whitespace collapsed."""
    return collapse_space(F.regexp_replace(_col(c), "[0-9]", ""))


def street_number(c, exceptions=("via 8 ottobre 2001",)) -> Column:
    """First run of digits of the phrase after removing street names that contain numbers."""
    t = F.lower(_col(c))
    for name in exceptions:
        t = F.replace(t, F.lit(name), F.lit(""))
    return F.regexp_extract(t, "([0-9]+)", 1)


def address_tokens(c) -> Column:
    """Fold an address into its token array (unsorted).

    Lower-case, expand 'f.lli', isolate punctuation, fold accents, isolate digit runs,
    split on whitespace.
    """
    t = F.lower(_col(c))
    t = F.replace(t, F.lit("f.lli"), F.lit("fratelli"))
    punct = "".join("\\" + ch for ch in KEY_PUNCTUATION)
    t = F.regexp_replace(t, f"([{punct}])", " $1 ")
    t = F.translate(t, ACCENTS_FROM, ACCENTS_TO)
    t = F.regexp_replace(t, "([0-9]+)", " $1 ")
    return F.filter(F.split(t, WS + "+"), lambda x: x != F.lit(""))


def address_key(c) -> Column:
    """Order-free join key: folded tokens sorted by code point, joined by one space."""
    return F.array_join(F.sort_array(address_tokens(c)), " ")


def token_weight(tok: Column) -> Column:
    """A token weighs 0.5 when it is all digits, otherwise 1."""
    return F.when(tok.rlike("^[0-9]+$"), F.lit(0.5)).otherwise(F.lit(1.0))


def compose_lower(*parts) -> Column:
    """Parts joined by single spaces and lower-cased; any null part gives null."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(_col(p))
    return F.lower(F.concat(*pieces))


def clean_social_text(c) -> Column:
    """Strip mentions and links, decode '&amp;', collapse whitespace, as the text model expects.

    Order matters: a mention with the one whitespace after it becomes a space (a mention at
    the very end stays); '&amp;' becomes '&'; whitespace collapses and the ends are trimmed;
    then everything from the first 'http://' / 'https://', and then from the first 'www.',
    is cut. Nothing is trimmed afterwards.
    """
    t = F.regexp_replace(_col(c), r"(?U)@\S*\s", " ")
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    t = collapse_space(t)
    t = F.regexp_replace(t, r"(?s)https?://.*$", "")
    t = F.regexp_replace(t, r"(?s)www\..*$", "")
    return t


def leading_int(c) -> Column:
    """Leading integer of a text such as '5+' (5); null when it does not start with digits."""
    return F.regexp_extract(_col(c), r"^\s*([0-9]+)", 1).try_cast("int")
