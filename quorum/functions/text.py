"""Column expressions for page text, names and labels.

Everything here is a ``Column -> Column`` function built from Spark's native
string functions, so no Python runs in the executors.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip()/str.split() see it: Unicode White_Space plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_RUNS = rf"(?U){_WS}+"


def lit_pattern(pattern: str) -> Column:
    return F.lit(pattern)


def strip(c: Column) -> Column:
    """Trim Unicode whitespace, CR and LF included, from both ends."""
    return F.trim(c, F.lit(_WS_CHARS))


def collapse_whitespace(c: Column) -> Column:
    """Replace every whitespace run by one space."""
    return F.regexp_replace(c, lit_pattern(_RUNS), F.lit(" "))


def decode_entities(c: Column) -> Column:
    """Decode HTML/XML character references (``&amp;``, ``&#233;``, ``&apos;`` ...).

    The JVM decoder is only called for values that contain an ampersand, so the
    common case stays a cheap native ``contains`` test.
    """
    fixed = F.replace(c, F.lit("&apos;"), F.lit("'"))
    decoded = F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"),
                        F.lit("unescapeHtml4"), fixed)
    return F.when(c.contains("&"), decoded).otherwise(c)


def remove_comments(c: Column) -> Column:
    """Drop ``<!-- ... -->`` comments, which contribute no text."""
    return F.regexp_replace(c, lit_pattern(r"(?s)<!--.*?-->"), F.lit(""))


def remove_tags(inner_html: Column) -> Column:
    return F.regexp_replace(inner_html, lit_pattern(r"<[^>]*>"), F.lit(""))


def element_text(inner_html: Column) -> Column:
    """Text of an element from its inner HTML: tags removed, entities decoded."""
    return decode_entities(remove_tags(inner_html))


def element_text_pieces_stripped(inner_html: Column) -> Column:
    """Text with each text piece between tags stripped and empty pieces dropped.

    This is what ``get_text(strip=True)`` returns for a table cell.
    """
    pieces = F.split(inner_html, r"<[^>]*>", -1)
    return F.array_join(F.transform(pieces, lambda p: strip(decode_entities(p))), "")


# --- recodes on House ballots -------------------------------------------------

def normalize_vote(vote: Column) -> Column:
    """Whole-value recode: 'Yea' and 'Aye' to 'Yes', 'Nay' to 'No'; others unchanged."""
    return (F.when(vote.isin("Yea", "Aye"), F.lit("Yes"))
            .when(vote == "Nay", F.lit("No"))
            .otherwise(vote))


def party_letter(party: Column) -> Column:
    """First character of the party name; '' and null pass through."""
    return F.substring(party, 1, 1)


def strip_name_suffix(name: Column) -> Column:
    """The part of a ballot name before the first ' (' ('Amodei (NV)' -> 'Amodei')."""
    return F.substring_index(name, " (", 1)


def member_id_from_link(href: Column, prefix: str) -> Column:
    """Remove every occurrence of ``prefix`` (case-sensitive); external URLs pass whole."""
    return F.replace(href, F.lit(prefix), F.lit(""))


def state_from_label(label: Column) -> Column:
    """State name before the first ' (' of a roster label, or the whole label."""
    return F.substring_index(label, " (", 1)


def split_member_name(name: Column) -> tuple[Column, Column]:
    """Split 'Last, First' at the first ', '; first name is null without one."""
    parts = F.split(name, ", ", 2)
    return F.get(parts, 0), F.get(parts, 1)


# --- accent folding and matching keys ----------------------------------------

# Latin letters that carry no Unicode decomposition but are plain letters with a
# stroke or a ligature; they are folded the way transliteration tables do.
_SPECIAL_FOLDS = {
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ħ": "h", "Ħ": "H",
    "ı": "i", "ŧ": "t", "Ŧ": "T", "ð": "d", "Ð": "D",
}
_MULTI_FOLDS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "TH"}


def _fold_table() -> tuple[str, str]:
    """Map every precomposed Latin letter to its base ASCII letter.

    Built from Unicode decomposition data rather than typed in: a code point in the
    Latin-1 Supplement, Latin Extended-A/B or Latin Extended Additional blocks whose
    canonical decomposition starts with a plain letter followed only by combining
    marks folds to that letter. Plain are ASCII letters and the special ones above;
    ligatures lose their marks here and are spelt out later.
    """
    src, dst = [], []
    blocks = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in blocks:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = decomposed[0], decomposed[1:]
            plain = base.isascii() and base.isalpha() or base in _SPECIAL_FOLDS or base in _MULTI_FOLDS
            if len(decomposed) > 1 and plain and all(unicodedata.combining(m) for m in marks):
                src.append(ch)
                dst.append(_SPECIAL_FOLDS.get(base, base))
    for ch, base in _SPECIAL_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def fold_diacritics(c: Column) -> Column:
    """Strip diacritics from Latin letters ('é' -> 'e', 'ñ' -> 'n', 'ß' -> 'ss'), whether
    they are part of the character or follow it as combining marks."""
    folded = F.regexp_replace(F.translate(c, _FOLD_FROM, _FOLD_TO), r"(?<=[A-Za-z])\p{M}+", "")
    return reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])),
                  _MULTI_FOLDS.items(), folded)


def remove_parenthesized(c: Column) -> Column:
    """Remove each shortest '(...)' on a line ('Lujan (D-NM)' -> 'Lujan ')."""
    # (?d): only LF ends a line, as in Python's regular expressions.
    return F.regexp_replace(c, lit_pattern(r"(?d)\(.*?\)"), F.lit(""))


def name_key(c: Column, drop_parentheses: bool = True) -> Column:
    """Lower-case ASCII matching key: parentheses dropped, whitespace collapsed, trimmed.

    Most names are plain ASCII words with single spaces; those are only trimmed and lower-cased.
    """
    base = remove_parenthesized(c) if drop_parentheses else c
    return (F.when(c.rlike(r"[^ -~]|  |\("), fold_diacritics(F.lower(strip(collapse_whitespace(base)))))
            .otherwise(F.lower(F.trim(c))))


def ballot_name_key(name: Column) -> Column:
    """Key of a Senate ballot name ('Luján  (D-NM)' -> 'lujan')."""
    return name_key(name, drop_parentheses=True)


def roster_full_key(full_name: Column) -> Column:
    """Key of a roster full name; parentheses stay ('Bimore (R-WI)' -> 'bimore (r-wi)')."""
    return name_key(full_name, drop_parentheses=False)


def roster_surname_key(last_name: Column) -> Column:
    """Key of a roster surname: lower-cased and folded, not trimmed."""
    return fold_diacritics(F.lower(last_name))


def ballot_state(name: Column) -> Column:
    """ST of a Senate ballot label 'Surname (P-ST)': after the last '-' in the first
    parentheses, trimmed and upper-cased; null when there is none."""
    inner = F.regexp_extract(name, r"\(([^)]*)\)", 1)
    st = F.upper(strip(F.regexp_extract(inner, r"-([^-]*)$", 1)))
    return F.when(inner.contains("-") & (st != ""), st)
