"""Format-preserving pseudonyms for personal data in texts.

A value becomes another value of the same format by a keyed permutation, so equal
values keep equal pseudonyms across all documents and different values never meet.
The permutation is a Feistel network over mixed bases: a value is a list of digits,
each with its own base, whose two halves take turns being shifted by a keyed hash of
the other half.  Only SQL functions are used.

==============  =====================================================================
card numbers    13 to 19 digits with a valid checksum; all but the last are permuted, the
                last makes the checksum valid again.  Other long numbers stay
phone numbers   permuted digits behind an unchanged country code, in any notation
identity        000-00-0000 with permuted digits
numbers
IPv4 addresses  permuted bytes
e-mail          letters and digits permuted as such, except in the last part of the domain
addresses
secrets         hexadecimal strings of 32 to 64 digits, permuted in base 16
dates           real dates from 1900 to 2099, as 2001-12-31, 31.12.2001 or 12/31/2001; the
                same day in two notations keeps one pseudonym
==============  =====================================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Kind -> pattern.  Where two could start at the same place the earlier one wins; card numbers come last.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*\.[A-Za-z]{2,}+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?<![Vv])(?<![Vv]ersion )(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "day": r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1(?:19|20)[0-9]{2})(?![0-9]|[./-][0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])|\+[0-9]{1,3}(?:[ .-]?[0-9]){8,12}(?![0-9A-Za-z])",
}
CARD_DIGITS = range(19, 12, -1)

# What every match contains: four digits close together, an @ or a long hexadecimal run.
HINT = r"[0-9](?:[^\n]{0,2}[0-9]){3}|@|[0-9a-fA-F]{32}"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _permute(digits: str, key: str, kind: str) -> str:
    """SQL that permutes digits, an array of structs (v: value, b: base)."""
    other = "if(r % 2 = 0, slice(x, size(x) div 2 + 1, size(x)), slice(x, 1, size(x) div 2))"
    seen = f"concat_ws(',', {key}, '{kind}', string(r), string(size(x)), transform({other}, e -> concat(e.v, '/', e.b)))"
    shift = f"pmod(xxhash64(sha2({seen}, 256), j), e.b)"
    return (f"aggregate(sequence(0, {ROUNDS - 1}), {digits}, (x, r) -> transform(x, (e, j) -> "
            f"if((j < size(x) div 2) = (r % 2 = 0), named_struct('v', int(pmod(e.v + {shift}, e.b)), 'b', e.b), e)))")


def _characters(text: str, key: str, kind: str, alphabet: str | None = None) -> str:
    """SQL that permutes a text's characters within their classes: digits, small and capital letters.
    With alphabet, all characters come from it instead."""
    if alphabet:
        digit = f"named_struct('v', locate(c, '{alphabet}') - 1, 'b', {len(alphabet)})"
        back = f"substring('{alphabet}', e.v + 1, 1)"
    else:
        digit = ("named_struct('v', case when c rlike '^[0-9]$' then ascii(c) - 48 when c rlike '^[a-z]$' then ascii(c) - 97 "
                 "when c rlike '^[A-Z]$' then ascii(c) - 65 else 0 end, "
                 "'b', case when c rlike '^[0-9]$' then 10 when c rlike '^[a-zA-Z]$' then 26 else 1 end)")
        back = "case when e.b = 1 then c when e.b = 10 then char(48 + e.v) when c rlike '^[a-z]$' then char(97 + e.v) else char(65 + e.v) end"
    characters = f"filter(split({text}, ''), c -> c <> '')"
    return f"array_join(zip_with({_permute(f'transform({characters}, c -> {digit})', key, kind)}, {characters}, (e, c) -> {back}), '')"


def _checksum(digits: str) -> str:
    """SQL for a card number's checksum modulo 10 (every second digit from the right, after the last, doubled)."""
    return (f"aggregate(transform(reverse(filter(split({digits}, ''), c -> c <> '')), (c, i) -> if(i % 2 = 0, int(c), int(c) * 2 - if(int(c) > 4, 9, 0))), "
            "0, (a, d) -> a + d) % 10")


def _card_numbers(text: str) -> str:
    """SQL for the distinct card numbers in a text, longest first.  Each length is looked for at every
    number, so a card number is also found where other numbers stand right before or after it."""
    found = ", ".join(
        f"regexp_extract_all({text}, '(?<![0-9A-Za-z])(?=([0-9](?:[ -]?[0-9]){{{n - 1}}})(?![0-9A-Za-z]))', 1)" for n in CARD_DIGITS)
    checksum = _checksum("regexp_replace(m, '[^0-9]', '')")
    return f"filter(array_distinct(flatten(array({found}))), m -> {checksum} = 0)"


def _pattern(text: str) -> str:
    """SQL for the pattern of all personal data in a text.  No pattern can tell a valid checksum, so
    the text's own card numbers are written out in it."""
    others = _sql_text("|".join(PATTERNS.values()))
    with_cards = f"concat({others}, '|(?<![0-9A-Za-z])(?:', array_join(cards, '|'), ')(?![0-9A-Za-z])')"
    return (f"if({text} rlike '[0-9](?:[ -]?[0-9]){{12}}', "
            f"transform(array({_card_numbers(text)}), cards -> if(size(cards) = 0, {others}, {with_cards}))[0], {others})")


def _in_places(m: str, digits: str) -> str:
    """SQL that writes digits, as many as m has, in the places of m's own."""
    places = f"filter(split({m}, ''), c -> c <> '')"
    return (f"transform(array({digits}), q -> array_join(transform({places}, (c, i) -> if(c rlike '^[0-9]$', "
            f"substring(q, 1 + size(filter(slice({places}, 1, i), b -> b rlike '^[0-9]$')), 1), c)), ''))[0]")


def _phone(m: str, key: str) -> str:
    """Permute the digits after the country code; how they are grouped has no part in it."""
    return _in_places(m, _characters(f"regexp_replace({m}, '[^0-9]', '')", key, "phone"))


def _card(m: str, key: str) -> str:
    """Permute all digits but the last; the last one brings back the checksum."""
    plain = f"regexp_replace({m}, '[^0-9]', '')"
    body = _characters(f"substring({plain}, 1, length({plain}) - 1)", key, "card")
    restored = f"concat(p, string(pmod({_checksum(plain)} - {_checksum('concat(p, 0)')}, 10)))"
    return _in_places(m, f"transform(array({body}), p -> {restored})[0]")


def _day(m: str, key: str) -> str:
    """Another day: the year and the day in the year are permuted; 29 February only among leap years."""
    date = (f"case when {m} like '____-%' then try_to_date({m}, 'yyyy-MM-dd') when {m} like '%.%' then try_to_date({m}, 'd.M.yyyy') "
            f"else try_to_date({m}, 'M/d/yyyy') end")
    usual = (f"transform(array({_permute('''array(named_struct('v', year(d) - 1900, 'b', 200), named_struct('v', dayofyear(make_date(2001, month(d), day(d))) - 1, 'b', 365))''', key, 'day')}), "
             "x -> make_date(1900 + x[0].v, month(date_add(date'2001-01-01', x[1].v)), day(date_add(date'2001-01-01', x[1].v))))[0]")
    leap = f"make_date(1904 + 4 * {_permute('''array(named_struct('v', (year(d) - 1904) div 4, 'b', 49))''', key, 'leap day')}[0].v, 2, 29)"
    padded = f"{m} rlike '^[0-9]{{2}}[./][0-9]{{2}}[./]'"
    written = (f"case when {m} like '____-%' then date_format(n, 'yyyy-MM-dd') when {m} like '%.%' then date_format(n, if({padded}, 'dd.MM.yyyy', 'd.M.yyyy')) "
               f"else date_format(n, if({padded}, 'MM/dd/yyyy', 'M/d/yyyy')) end")
    other = f"if(month(d) = 2 and day(d) = 29, {leap}, {usual})"
    return f"coalesce(get(transform(filter(array({date}), d -> d is not null), d -> transform(array({other}), n -> {written})[0]), 0), {m})"


def _pseudonym(m: str, key: str) -> str:
    """SQL for the pseudonym of one match m."""
    tail = f"regexp_extract({m}, '[.][A-Za-z]+$', 0)"
    country = f"regexp_extract({m}, '^[+][0-9]{{1,3}}(?=[ .(-])|^[+][0-9]', 0)"
    octets = _permute(f"transform(split({m}, '[.]'), c -> named_struct('v', int(c), 'b', 256))", key, "address")

    def full(kind: str) -> str:
        return _sql_text(f"^(?:{PATTERNS[kind]})$")

    return f"""case
        when {m} like '%@%' then concat({_characters(f"substring({m}, 1, length({m}) - length({tail}))", key, "email")}, {tail})
        when {m} rlike '^[0-9a-f]{{32,64}}$' then {_characters(m, key, "secret", "0123456789abcdef")}
        when {m} rlike '^[0-9A-F]{{32,64}}$' then upper({_characters(f"lower({m})", key, "secret", "0123456789abcdef")})
        when {m} rlike {full("address")} then array_join(transform({octets}, e -> string(e.v)), '.')
        when {m} rlike {full("day")} then {_day(m, key)}
        when {m} rlike {full("identity")} then {_characters(m, key, "identity")}
        when {m} rlike {full("phone")} then concat({country}, {_phone(f"substring({m}, length({country}) + 1)", key)})
        else {_card(m, key)} end"""


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """docs with personal data in text_column replaced; everything else, and all other columns, stay.

    key is the secret that selects the permutation; the same key gives the same pseudonyms
    in every run.  Look-alikes that no format accepts (31.02.2001, 999.1.1.1) stay, as do
    long numbers whose checksum is that of no card.  Null
    texts stay null, empty and blank ones as they are; repeated rows are treated alike.
    count_column, if named, is added with the number of values replaced (0 for null).
    """
    text = f"`{text_column}`"
    found = f"regexp_extract_all({text}, {_pattern(text)}, 0)"
    replaced = (f"transform(array({_pattern(text)}), p -> array_join(zip_with(split({text}, p, -1), "
                f"transform(regexp_extract_all({text}, p, 0), m -> {_pseudonym('m', _sql_text(key))}), "
                "(part, new) -> concat(part, coalesce(new, ''))), ''))[0]")
    hinted = f"{text} rlike {_sql_text(HINT)}"
    if count_column:
        docs = docs.withColumn(count_column, F.expr(f"if({hinted}, size({found}), 0)"))
    return docs.withColumn(text_column, F.expr(f"if({hinted}, {replaced}, {text})"))
