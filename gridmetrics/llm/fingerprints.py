"""Document fingerprints that show whether two texts are equal, how alike they are and where they differ.

A fingerprint is a Merkle tree written as text: `root:body`.  The text's sections (cut
after blank lines) hold paragraphs (cut after line breaks), and each has a digest made
of its parts' digests, up to the root.  Equal roots mean equal texts.  The body keeps,
per section (;) and paragraph (,), short digests of its phrases: up to PHRASE_WORDS
words that end with a sentence, or pieces of text without spaces, cut after certain characters.  Branches that differ between two bodies locate an
edit, and the share of common phrases measures likeness.  Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE_WORDS = 8

# Every character of a text is in exactly one section, paragraph and phrase.
SECTION_START = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_START = r"(?<=\n)(?=[^\n])"
# Text without spaces, such as Chinese or encoded data: longer runs than this are no words.
WORD_CHARS, PIECE_CHARS = 40, 64
# A piece ends after one of these, wherever it stands: CJK punctuation, a sixteenth of all other
# characters from U+0E00 on, and some letters and digits.
CUT = "、。！，？gqxGQX07" + "".join(f"\\x{{{c:X}}}-\\x{{{c + 0x3F:X}}}" for c in range(0x0E00, 0xD800, 0x400))
_WORD = rf"(?!\S{{{WORD_CHARS + 1}}})\S++"
_PIECE = rf"(?=\S{{{WORD_CHARS + 1}}})[^\s{CUT}]{{0,{PIECE_CHARS - 1}}}+\S\s*+"
PHRASE = rf"\s*+(?:{_PIECE}|(?:{_WORD}(?<![.!?])\s++){{0,{PHRASE_WORDS - 1}}}{_WORD}\s*+)"


def _paragraphs(section: Column) -> Column:
    return F.split(section, PARAGRAPH_START, -1)


def _root(sections: Column) -> Column:
    def digest(section: Column) -> Column:
        return F.sha2(F.array_join(F.transform(_paragraphs(section), lambda p: F.sha2(p, 256)), ""), 256)

    return F.substring(F.sha2(F.array_join(F.transform(sections, digest), ""), 256), 1, 32)


def _phrases(paragraph: Column) -> Column:
    parts = F.when(paragraph.rlike(r"\S"), F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0))).otherwise(F.array(paragraph))
    return F.array_join(F.transform(parts, lambda x: F.lpad(F.hex(F.xxhash64(x).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), " ")


def _body(sections: Column) -> Column:
    return F.array_join(F.transform(sections, lambda s: F.array_join(F.transform(_paragraphs(s), _phrases), ",")), ";")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text.  A null text has that of an empty one."""
    sections = F.array(F.split(F.coalesce(text, F.lit("")), SECTION_START, -1))
    return F.transform(sections, lambda s: F.concat(_root(s), F.lit(":"), _body(s)))[0]


def _all_phrases(print_: Column) -> Column:
    return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[ ,;]"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: 1 for equal roots, else twice the common phrases over all phrases of both,
    each different phrase counted once.  Null if a fingerprint is null."""
    both = F.array(F.struct(_all_phrases(a).alias("a"), _all_phrases(b).alias("b")))
    share = F.transform(both, lambda x: 2 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"])))[0]
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), share)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where two fingerprints' trees differ: (section, paragraph), counted from 1, of every paragraph
    that is not the same in both texts at that place.  Sections with equal branches are passed over."""
    def parts(print_: Column) -> Column:
        return F.split(F.substring_index(print_, ":", -1), ";")

    def in_section(x: Column, i: Column) -> Column:
        pairs = F.arrays_zip(*(F.split(F.coalesce(x[side], F.lit("")), ",").alias(side) for side in "ab"))
        marked = F.transform(pairs, lambda p, j: F.when(~p["a"].eqNullSafe(p["b"]), F.struct((i + 1).alias("section"), (j + 1).alias("paragraph"))))
        return F.when(x["a"].eqNullSafe(x["b"]), F.slice(marked, 1, 0)).otherwise(F.filter(marked, lambda m: m.isNotNull()))

    return F.flatten(F.transform(F.arrays_zip(parts(a).alias("a"), parts(b).alias("b")), in_section))
